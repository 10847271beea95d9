SELECT * FROM entry WHERE tier IN ('legacy', 'hosted') AND id NOT IN (SELECT from_id FROM mapping)
