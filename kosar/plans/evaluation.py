"""Evaluate a pinned model on the leave-one-out split of the basket lines.

The model is keyed by raw text; the split by dictionary codes. Both sides of
the model are bound to the split's codes by equi-joins on the text, so a
basket or product the model does not know simply has no factors (zeros).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kosar.operators import evaluation
from kosar.operators.scoring import FactorModel
from kosar.plans.splitting import SplitData


def bind_model(data: SplitData, model: FactorModel) -> tuple[DataFrame, DataFrame]:
    """(basket_id, factors) and (product_id, factors, bias) in the split's codes."""
    basket_f = model.baskets.join(data.baskets(), "basket").select("basket_id", "factors")
    product_f = model.products.join(data.products(), "product").select("product_id", "factors", "bias")
    return basket_f, product_f


def basket_table(data: SplitData, model: FactorModel) -> DataFrame:
    """Per test basket: held-out product, score, rank, rating and AUC (cached)."""
    basket_f, product_f = bind_model(data, model)
    n_products = data.products().count()
    return evaluation.per_basket(
        data.test_triplets(), data.train_triplets(), basket_f, product_f, n_products, model.k
    ).cache()


def evaluate(data: SplitData, model: FactorModel) -> DataFrame:
    """All eight metrics as (metric, value)."""
    lo, hi = evaluation.rating_range(data.train_triplets())
    return evaluation.all_metrics(basket_table(data, model), lo, hi)


def sampled_auc(data: SplitData, model: FactorModel, samples: int = 100) -> DataFrame:
    basket_f, product_f = bind_model(data, model)
    n_products = data.products().count()
    return evaluation.sampled_auc(
        data.test_triplets(), data.train_triplets(), basket_f, product_f, n_products, model.k, samples
    )


def popularity_auc(data: SplitData) -> DataFrame:
    return evaluation.popularity_auc(data.test_triplets(), data.train_triplets(), data.products())


# DuckDB reference SQL: brute force over every basket-product pair.

def _ctes() -> str:
    from kosar.operators.scoring import dot_sql
    from kosar.plans.splitting import TRIPLETS_CTE

    return f"""{TRIPLETS_CTE},
pd AS (SELECT code AS product_id, key AS product FROM dict WHERE dictionary = 'product'),
pf AS (SELECT pd.product_id, m.factors, m.bias FROM pd LEFT JOIN model_product_factors m USING (product)),
bf AS (SELECT d.code AS basket_id, m.factors FROM dict d JOIN model_basket_factors m ON m.basket = d.key
       WHERE d.dictionary = 'basket'),
tst AS (SELECT basket_id, product_id, rating FROM triplets WHERE split = 'test'),
allscores AS (
  SELECT t.basket_id, p.product_id,
         coalesce(p.bias, 0) + coalesce({dot_sql('bf.factors', 'p.factors')}, 0) AS score
  FROM tst t LEFT JOIN bf USING (basket_id) CROSS JOIN pf p
),
pos AS (SELECT t.basket_id, t.product_id, t.rating, a.score
        FROM tst t JOIN allscores a USING (basket_id, product_id)),
ranks AS (
  SELECT p.basket_id, p.product_id, p.score, p.rating,
         1 + count(*) FILTER (WHERE a.score > p.score OR (a.score = p.score AND a.product_id < p.product_id)) AS rank
  FROM pos p JOIN allscores a USING (basket_id)
  GROUP BY p.basket_id, p.product_id, p.score, p.rating
),
aucs AS (
  SELECT p.basket_id, avg(CASE WHEN a.score < p.score THEN 1.0 ELSE 0.0 END) AS auc
  FROM pos p JOIN allscores a USING (basket_id)
  WHERE NOT EXISTS (SELECT 1 FROM triplets o
                    WHERE o.basket_id = p.basket_id AND o.product_id = a.product_id)
  GROUP BY p.basket_id
),
rng AS (SELECT min(rating) AS lo, max(rating) AS hi FROM triplets WHERE split = 'train'),
errs AS (SELECT r.*, least(greatest(r.score, rng.lo), rng.hi) - r.rating AS err FROM ranks r, rng)"""


HOLDOUT_RANKS_SQL = f"""
WITH {_ctes()}
SELECT basket_id, product_id, score, rank, rating FROM ranks
"""

RMSE_SQL = f"""
WITH {_ctes()}
SELECT avg(e) AS rmse FROM (SELECT basket_id, sqrt(avg(err * err)) AS e FROM errs GROUP BY basket_id)
"""

RMSE_POOLED_SQL = f"""
WITH {_ctes()}
SELECT sqrt(avg(err * err)) AS rmse FROM errs
"""

PRECISION_AT_K_SQL = f"""
WITH {_ctes()}
SELECT CAST(k AS INTEGER) AS k, avg(CASE WHEN rank <= k THEN 1.0 / k ELSE 0.0 END) AS precision
FROM ranks, (VALUES (1), (3), (5), (10)) ks(k) GROUP BY k
"""

RECALL_AT_K_SQL = f"""
WITH {_ctes()}
SELECT CAST(10 AS INTEGER) AS k, avg(CASE WHEN rank <= 10 THEN 1.0 ELSE 0.0 END) AS recall FROM ranks
"""

NDCG_AT_K_SQL = f"""
WITH {_ctes()}
SELECT CAST(10 AS INTEGER) AS k, avg(CASE WHEN rank <= 10 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg FROM ranks
"""

AUC_SQL = f"""
WITH {_ctes()}
SELECT avg(auc) AS auc FROM aucs
"""

EVALUATE_PINNED_MODEL_SQL = f"""
WITH {_ctes()}
SELECT 'RMSE' AS metric, (SELECT avg(abs(err)) FROM errs) AS value
UNION ALL SELECT 'Precision1', avg(CASE WHEN rank <= 1 THEN 1.0 ELSE 0.0 END) FROM ranks
UNION ALL SELECT 'Precision3', avg(CASE WHEN rank <= 3 THEN 1.0 / 3 ELSE 0.0 END) FROM ranks
UNION ALL SELECT 'Precision5', avg(CASE WHEN rank <= 5 THEN 1.0 / 5 ELSE 0.0 END) FROM ranks
UNION ALL SELECT 'Precision10', avg(CASE WHEN rank <= 10 THEN 1.0 / 10 ELSE 0.0 END) FROM ranks
UNION ALL SELECT 'Recall10', avg(CASE WHEN rank <= 10 THEN 1.0 ELSE 0.0 END) FROM ranks
UNION ALL SELECT 'NDCG10', avg(CASE WHEN rank <= 10 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) FROM ranks
UNION ALL SELECT 'AUC', (SELECT avg(auc) FROM aucs)
"""


def _popularity_ctes() -> str:
    from kosar.plans.splitting import TRIPLETS_CTE

    return f"""{TRIPLETS_CTE},
pd AS (SELECT code AS product_id FROM dict WHERE dictionary = 'product'),
pop AS (SELECT pd.product_id, count(t.product_id) AS score
        FROM pd LEFT JOIN (SELECT product_id FROM triplets WHERE split = 'train') t USING (product_id)
        GROUP BY pd.product_id),
tst AS (SELECT basket_id, product_id FROM triplets WHERE split = 'test'),
pos AS (SELECT t.basket_id, t.product_id, p.score FROM tst t JOIN pop p USING (product_id)),
aucs AS (
  SELECT p.basket_id, avg(CASE WHEN a.score < p.score THEN 1.0 ELSE 0.0 END) AS auc
  FROM pos p CROSS JOIN pop a
  WHERE NOT EXISTS (SELECT 1 FROM triplets o
                    WHERE o.basket_id = p.basket_id AND o.product_id = a.product_id)
  GROUP BY p.basket_id
)"""


POPULARITY_AUC_SQL = f"""
WITH {_popularity_ctes()}
SELECT avg(auc) AS auc FROM aucs
"""
