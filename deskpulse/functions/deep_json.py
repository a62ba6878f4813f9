"""Decode arbitrarily nested JSON inside Python UDFs."""

import json
import re

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def strict_decoder() -> json.JSONDecoder:
    """Return a JSON decoder that rejects NaN, Infinity and -Infinity."""
    return json.JSONDecoder(parse_constant=_reject_constant)


def decode(decoder: json.JSONDecoder, text: str) -> object:
    """Decode JSON or raise ``ValueError``. Fall back to the slower iterative parser only on ``RecursionError``."""
    try:
        return decoder.decode(text)
    except RecursionError:
        return decode_with_stack(decoder, text)


def decode_with_stack(decoder: json.JSONDecoder, text: str) -> object:
    """Decode JSON iteratively, tracking open containers on a stack and using ``decoder`` only for scalars."""
    root = []
    stack, pos = [root], _WHITESPACE.match(text).end()

    def consume(token: str) -> bool:
        nonlocal pos
        if matched := text.startswith(token, pos):
            pos = _WHITESPACE.match(text, pos + 1).end()
        return matched

    def parse_value() -> object:
        nonlocal pos
        for opening_bracket, container_type in ("{", dict), ("[", list):
            if consume(opening_bracket):
                return container_type()
        scalar, end = decoder.raw_decode(text, pos)
        pos = _WHITESPACE.match(text, end).end()
        return scalar

    while not root or len(stack) > 1:
        container = stack[-1]
        if container is not root and consume(_CLOSING_BRACKETS[type(container)]):
            stack.pop()
            continue
        if container and not consume(","):
            raise ValueError(f"no comma at {pos}")
        item = parse_value()
        if type(container) is list:
            container.append(item)
        elif type(item) is str and consume(":"):
            key, item = item, parse_value()
            container[key] = item
        else:
            raise ValueError(f"no name and colon before {pos}")
        if type(item) in _CLOSING_BRACKETS:
            stack.append(item)
    if pos < len(text):
        raise ValueError(f"more text at {pos}")
    return root[0]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")
