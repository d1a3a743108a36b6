"""DataFrame operators: fraud windows, changelog tables, joins, user commands, records."""
