-- Each window with every rule that it satisfies.
SELECT w.*, rule_id, action
FROM (SELECT * FROM {{tree_nodes}} WHERE is_window) w
JOIN window_rules
    ON (class_pattern IS NULL OR try(regexp_matches(window_class, class_pattern)))
    AND (instance_pattern IS NULL OR try(regexp_matches(window_instance, instance_pattern)))
    AND (role_pattern IS NULL OR try(regexp_matches(window_role, role_pattern)))
    AND (title_pattern IS NULL OR try(regexp_matches(name, title_pattern)))
