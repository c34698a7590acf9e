-- Every staged row in the serving schema.
WITH {{stage_as_serving}}
SELECT * FROM stage_as_serving
