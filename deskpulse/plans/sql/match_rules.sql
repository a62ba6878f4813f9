SELECT tree_id, path, rule_id, window_id, action FROM {{rule_matches}}
