SELECT seq, host, ts, celsius, error FROM {{temperature_status}}
