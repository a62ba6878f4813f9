"""Parse raw probe output, layout snapshots and configuration files into typed rows.

Capture parsers filter the ``captures`` feed to their own sources and preserve ``seq``, ``host`` and
``ts``. They never fail on a malformed payload: its values are null and ``error`` gives the reason.
They are stateless, so they also run on streams, and they leave deduplication to the caller.
"""
