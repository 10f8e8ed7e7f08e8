"""kosar: basket analytics and product recommendation on Spark.

The package turns a table of shopping-list lines into deduplicated, split and
rated basket-product triplets, trains a Bayesian Personalized Ranking model
across a cluster, measures it, and serves logged top-N recommendations for a
table or a stream of requests. Every step is a DataFrame transformation, so
Catalyst plans it and the work is partitioned across executors.
"""

__all__ = ["config"]
