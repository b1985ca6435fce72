-- Stored object keys starting with '2024-02-1'.
SELECT object_key FROM bar_objects WHERE starts_with(object_key, '2024-02-1')
