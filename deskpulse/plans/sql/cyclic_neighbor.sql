SELECT * EXCLUDE (host, ts, route, focused) FROM {{switching_rings}}
