SELECT DISTINCT seq, host, iface, ts, rx_bytes, tx_bytes, chosen_by
FROM counters JOIN {{chosen_interfaces}} USING (host, iface)
