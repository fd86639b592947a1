"""Jobs that validate their parameters, compose operators and publish the results."""
