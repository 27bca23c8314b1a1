"""Jobs over a data folder: models, checks, reports, loads, layouts, streams, and their reference SQL."""
