-- One current served row per key.
WITH {{served_current}}
SELECT * FROM served_current
