"""Jobs that prepare text for language-model training: filters, joins, search and output."""
