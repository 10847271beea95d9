SELECT * FROM entry WHERE tier IN ('hosted', 'derived') AND id NOT IN (SELECT to_id FROM mapping)
