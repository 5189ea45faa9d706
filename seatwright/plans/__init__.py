"""Jobs that compose the operators into pipelines, from input tables to published results."""
