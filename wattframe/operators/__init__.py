"""DataFrame operators: projections, reshaping, joins, aggregates, ordered series, sets, spatial jobs, load planning and catalog checks."""
