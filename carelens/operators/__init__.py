"""General DataFrame operators: current versions, ranking, statistics, crosstabs, similarity."""
