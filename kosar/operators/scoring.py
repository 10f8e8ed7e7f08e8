"""Scoring and ranking a factor model's catalogue for baskets.

A model is two tables: basket factors ``(basket, factors)`` and product
factors ``(product, factors, bias)``. The score of a product for a basket is
``bias + basket . product``. The catalogue is numbered 0..N-1 in byte order
of the product text, and a basket's ranking orders the catalogue by score
descending, ties by product_id.

The catalogue is the small side: it is size-checked and broadcast, and each
*distinct* basket is scored once, however many requests ask for it.
Requests then join the ranked rows of their basket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosar.config import spread
from kosar.functions.vectors import score
from kosar.operators.broadcasting import broadcast_if_within, factor_row_bytes
from kosar.operators.ordering import dense_codes
from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join

DEFAULT_TOP_N = 5
# Requests wanting at most this many products share a bounded ranking.
SHORT_LIST = 20


@dataclass
class FactorModel:
    """Basket side, product side and the number of factors."""

    baskets: DataFrame  # basket string, factors array<double>
    products: DataFrame  # product string, factors array<double>, bias double
    k: int
    _catalogue: DataFrame | None = None
    _catalogue_size: int = 0


def catalogue(model: FactorModel) -> DataFrame:
    """Product side with product_id: (product_id, product, factors, bias).

    Computed once per model object and kept (it is small), so a stream or a
    batch of jobs on one pinned model numbers its products once.
    """
    if model._catalogue is None:
        codes = dense_codes(model.products.select("product"), "product", "product_id")
        model._catalogue = (
            model.products.join(codes, "product").select("product_id", "product", "factors", "bias").cache()
        )
        model._catalogue_size = model._catalogue.count()
    return model._catalogue


def catalogue_size(model: FactorModel) -> int:
    catalogue(model)
    return model._catalogue_size


def keep_count(top_n: Column, candidates: Column, default: int = DEFAULT_TOP_N) -> Column:
    """How many ranks a request keeps, as the endpoint's ``head(n)`` does.

    ``n`` is ``top_n`` or the default when null; ``n >= 0`` keeps
    ``min(n, N)``, a negative ``n`` keeps all but the last ``-n``.
    """
    n = F.coalesce(top_n, F.lit(default)).cast("long")
    total = candidates.cast("long")
    return F.when(n >= 0, F.least(n, total)).otherwise(F.greatest(total + n, F.lit(0).cast("long")))


def rank_baskets(
    baskets: DataFrame,
    cat: DataFrame,
    k: int,
    seen: DataFrame | None = None,
    limit: int | None = None,
    n_products: int | None = None,
) -> DataFrame:
    """Rank the catalogue for each basket of ``baskets`` (basket, factors).

    Returns (basket, rank, product_id, score, candidates). With ``seen``
    (basket, product_id of catalogue products), those products are left out
    and ranks are renumbered over what remains; ``candidates`` is the number
    of products left. With a literal ``limit`` only ranks up to it are kept,
    which Catalyst turns into a per-basket limit inside the window. Only ids
    and scores go through the ranking sort; the cross join keeps the basket
    partitioning, so the window adds no shuffle.
    """
    if n_products is None:
        n_products = cat.count()
    factors = cat.select("product_id", F.col("factors").alias("_pf"), "bias")
    small = broadcast_if_within(factors, n_products, factor_row_bytes(k))
    scored = spread(baskets.select("basket", F.col("factors").alias("_bf")), "basket")
    candidates = F.lit(n_products).cast("long")
    if seen is not None:
        seen_sets = seen.groupBy("basket").agg(F.collect_set("product_id").alias("_seen"))
        scored = scored.join(seen_sets, "basket", "left")
        candidates = candidates - F.coalesce(F.size("_seen"), F.lit(0)).cast("long")
    scored = scored.crossJoin(small)
    if seen is not None:
        scored = scored.where(
            F.col("_seen").isNull() | ~F.array_contains(F.col("_seen"), F.col("product_id"))
        )
    scored = scored.select(
        "basket",
        "product_id",
        score(F.col("_bf"), F.col("_pf"), F.col("bias"), k).alias("score"),
        candidates.alias("candidates"),
    )
    by_score = Window.partitionBy("basket").orderBy(F.col("score").desc(), F.col("product_id").asc())
    ranked = scored.select(
        "basket", F.row_number().over(by_score).alias("rank"), "product_id", "score", "candidates"
    )
    return ranked if limit is None else ranked.where(F.col("rank") <= F.lit(int(limit)))


def with_names(rows: DataFrame, cat: DataFrame, name: str = "product", n_products: int | None = None) -> DataFrame:
    """Attach product text to rows keyed by product_id (broadcast lookup)."""
    names = cat.select("product_id", F.col("product").alias(name))
    if n_products is None:
        n_products = cat.count()
    return rows.join(broadcast_if_within(names, n_products), "product_id")


def score_rank(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Full ranking for every distinct known basket that is requested."""
    wanted = requests.where(F.col("basket").isNotNull()).select("basket").distinct()
    known = model.baskets.join(wanted, "basket", "left_semi")
    cat = catalogue(model)
    n = catalogue_size(model)
    ranked = rank_baskets(known, cat, model.k, n_products=n)
    return with_names(ranked, cat, n_products=n).select("basket", "rank", "product_id", "product", "score")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Replayed deliveries repeat whole rows (rows equal in request_id are
    copies), so a plain ``distinct`` suffices: a hash aggregate on the row
    that combines copies map-side, where keeping one row per id would need a
    sort-based aggregate over the text columns.
    """
    return requests.distinct()


def classify_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Distinct requests with ``status``: ok, null_basket or unknown_basket."""
    keys = model.baskets.select("basket", F.lit(True).alias("_known"))
    joined = distinct_requests(requests).join(keys, "basket", "left")
    status = (
        F.when(F.col("basket").isNull(), "null_basket")
        .when(F.col("_known").isNull(), "unknown_basket")
        .otherwise("ok")
    )
    return joined.withColumn("status", status).drop("_known")


@dataclass
class Answers:
    """A request batch answered against one model."""

    requests: DataFrame  # distinct requests with status
    picked: DataFrame  # request_id, rank, product_id, product, score
    model: FactorModel

    def ok(self) -> DataFrame:
        return self.requests.where(F.col("status") == "ok")

    def release(self) -> None:
        """Drop the cached request classification (a stream does it per batch)."""
        self.requests.unpersist()

    def rejected(self) -> DataFrame:
        return self.requests.where(F.col("status") != "ok").select(
            "request_id", "basket", "top_n", "requested_at", F.col("status").alias("reason")
        )


def answer(
    requests: DataFrame,
    model: FactorModel,
    seen_lines: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    answered: DataFrame | None = None,
) -> Answers:
    """Top-N products for every answerable request.

    ``seen_lines`` (basket, product) makes the ranking leave out products
    already on the basket. Nothing is ranked for requests whose ``request_id``
    is in ``answered``; they get no products. Requests join their basket's ranked rows on the
    basket key; a basket asked about very often is a skewed key, which
    adaptive execution splits across tasks.
    """
    classified = classify_requests(requests, model).cache()
    ok = classified.where(F.col("status") == "ok")
    if answered is not None:
        ok = ok.join(answered, "request_id", "left_anti")
    wanted = ok.select("basket").distinct()
    known = model.baskets.join(wanted, "basket", "left_semi")
    cat = catalogue(model)
    seen = None
    if seen_lines is not None:
        seen = (
            seen_lines.join(wanted, "basket", "left_semi")
            .join(broadcast_if_within(cat.select("product", "product_id"), catalogue_size(model)), "product")
            .select("basket", "product_id")
            .distinct()
        )
    # Most requests want a few products. Baskets whose requests all want at
    # most SHORT_LIST ranks are ranked under that literal bound; only baskets
    # asked for long or negative top_n get their full ranking.
    n_products = catalogue_size(model)
    need = F.when(
        F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)) >= 0,
        F.least(F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)).cast("long"), F.lit(n_products).cast("long")),
    ).otherwise(F.lit(n_products).cast("long"))
    needs = ok.groupBy("basket").agg(F.max(need).alias("_need"), F.count(F.lit(1)).alias("_requests"))
    short = known.join(needs.where(F.col("_need") <= SHORT_LIST).select("basket"), "basket", "left_semi")
    long = known.join(needs.where(F.col("_need") > SHORT_LIST).select("basket"), "basket", "left_semi")
    ranked = rank_baskets(short, cat, model.k, seen, limit=SHORT_LIST, n_products=n_products).unionByName(
        rank_baskets(long, cat, model.k, seen, n_products=n_products)
    )
    keep = keep_count(F.col("top_n"), F.col("candidates"))
    # A basket asked about very often is a hot join key: its requests are
    # spread over buckets and its ranked rows copied to each bucket.
    hot = hot_keys(needs, ["basket"], "_requests", rows_per_task)
    matched = salted_join(
        ok.select("request_id", "basket", "top_n"), ranked, ["basket"], hot, [F.col("request_id")],
        condition=F.col("rank") <= keep,
    )
    picked = with_names(
        matched.select("request_id", "rank", "product_id", "score"),
        cat,
        n_products=n_products,
    ).select("request_id", "rank", "product_id", "product", "score")
    return Answers(classified, picked, model)


def top_n_rows(answers: Answers) -> DataFrame:
    """(request_id, rank, product_id, product_name, score) per kept rank."""
    return answers.picked.select(
        "request_id", "rank", "product_id", F.col("product").alias("product_name"), "score"
    )


def response_maps(answers: Answers) -> DataFrame:
    """Fold each answerable request's products into name and score maps.

    Keys are the decimal text of product_id. Requests with no products
    (top_n 0, or negative beyond the catalogue) get two empty maps.
    """
    folded = answers.picked.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id", "product", "score"))).alias("_items")
    )
    items = F.coalesce(
        F.col("_items"),
        F.array().cast("array<struct<rank:int,product_id:bigint,product:string,score:double>>"),
    )
    keys = F.transform(items, lambda x: x["product_id"].cast("string"))
    return (
        answers.ok()
        .select("request_id", "basket", "top_n", "requested_at")
        .join(folded, "request_id", "left")
        .select(
            "request_id",
            "basket",
            "top_n",
            "requested_at",
            F.map_from_arrays(keys, F.transform(items, lambda x: x["product"])).alias("product_name"),
            F.map_from_arrays(keys, F.transform(items, lambda x: x["score"])).alias("score"),
        )
    )


def request_records(answers: Answers, default_top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Log records: request_id, raw basket, effective top_n, prediction maps."""
    return timed_records(answers, default_top_n).drop("requested_at")


def timed_records(answers: Answers, default_top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Log records with the time of their request, which tells the log where to look for earlier copies."""
    maps = response_maps(answers)
    return maps.select(
        "request_id",
        "basket",
        F.coalesce(F.col("top_n"), F.lit(default_top_n)).cast("int").alias("top_n"),
        F.struct("product_name", "score").alias("prediction"),
        "requested_at",
    )


def request_outcomes(answers: Answers) -> DataFrame:
    """Requests per outcome: answered, empty, null_basket, unknown_basket."""
    n_products = catalogue_size(answers.model)
    keep = keep_count(F.col("top_n"), F.lit(n_products))
    with_n = answers.requests
    outcome = F.when(F.col("status") != "ok", F.col("status")).when(keep == 0, "empty").otherwise("answered")
    counts = with_n.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))
    spark = answers.requests.sparkSession
    every = spark.createDataFrame(
        [("answered",), ("empty",), ("null_basket",), ("unknown_basket",)], "outcome string"
    )
    return every.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("requests"), F.lit(0).cast("long")).alias("requests")
    )


def recommend_all(model: FactorModel, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The default top ``n`` for every basket the model knows.

    Baskets are hash-partitioned once, crossed with the broadcast catalogue
    (so the ranking window needs no further shuffle), and the literal bound
    lets Catalyst cut each basket to ``n`` rows inside the window
    (WindowGroupLimit). Only ids and scores go through the sort; product
    names are attached to the ``n`` survivors.
    """
    cat = catalogue(model)
    n_products = catalogue_size(model)
    factors = cat.select("product_id", F.col("factors").alias("_pf"), "bias")
    small = broadcast_if_within(factors, n_products, factor_row_bytes(model.k))
    scored = (
        spread(model.baskets.select("basket", F.col("factors").alias("_bf")), "basket")
        .crossJoin(small)
        .select("basket", "product_id", score(F.col("_bf"), F.col("_pf"), F.col("bias"), model.k).alias("score"))
    )
    w = Window.partitionBy("basket").orderBy(F.col("score").desc(), F.col("product_id").asc())
    names = broadcast_if_within(cat.select("product_id", F.col("product").alias("product_name")), n_products)
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .join(names, "product_id")
        .select("basket", "rank", "product_id", "product_name", "score")
    )


# DuckDB reference SQL over the input tables; lists are 1-based there.

def dot_sql(left: str, right: str, k: int = 8) -> str:
    """The unrolled dot product, summed left to right like :func:`score`."""
    return "(" + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(1, k + 1)) + ")"


def keep_sql(top_n: str, total: str, default: int = DEFAULT_TOP_N) -> str:
    n = f"coalesce({top_n}, {default})"
    return f"CASE WHEN {n} >= 0 THEN least({n}, {total}) ELSE greatest({total} + {n}, 0) END"


SERVING_CTE = f"""cat AS (
  SELECT row_number() OVER (ORDER BY product) - 1 AS product_id, product, factors, bias
  FROM model_product_factors
),
n_cat AS (SELECT count(*) AS n FROM cat),
req AS (SELECT DISTINCT ON (request_id) * FROM recommend_requests),
ok AS (SELECT * FROM req WHERE basket IN (SELECT basket FROM model_basket_factors)),
kb AS (SELECT basket, factors FROM model_basket_factors WHERE basket IN (SELECT basket FROM ok)),
ranked AS (
  SELECT kb.basket, c.product_id, c.product, c.bias + {dot_sql('kb.factors', 'c.factors')} AS score
  FROM kb CROSS JOIN cat c
),
ranked_rows AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY basket ORDER BY score DESC, product_id) AS INTEGER) AS rank
  FROM ranked
),
picked AS (
  SELECT o.request_id, r.rank, r.product_id, r.product AS product_name, r.score
  FROM ok o JOIN ranked_rows r USING (basket), n_cat
  WHERE r.rank <= {keep_sql('o.top_n', 'n_cat.n')}
),
records AS (
  SELECT o.request_id, o.basket, CAST(coalesce(o.top_n, {DEFAULT_TOP_N}) AS INTEGER) AS top_n,
         struct_pack(
           product_name := map(coalesce(list(CAST(p.product_id AS VARCHAR) ORDER BY p.rank) FILTER (WHERE p.rank IS NOT NULL), []::VARCHAR[]),
                               coalesce(list(p.product_name ORDER BY p.rank) FILTER (WHERE p.rank IS NOT NULL), []::VARCHAR[])),
           score := map(coalesce(list(CAST(p.product_id AS VARCHAR) ORDER BY p.rank) FILTER (WHERE p.rank IS NOT NULL), []::VARCHAR[]),
                        coalesce(list(p.score ORDER BY p.rank) FILTER (WHERE p.rank IS NOT NULL), []::DOUBLE[]))
         ) AS prediction
  FROM ok o LEFT JOIN picked p USING (request_id)
  GROUP BY o.request_id, o.basket, o.top_n
)"""

SCORE_RANK_SQL = f"""
WITH {SERVING_CTE}
SELECT basket, rank, product_id, product, score FROM ranked_rows
"""

TOP_N_SQL = f"""
WITH {SERVING_CTE}
SELECT request_id, rank, product_id, score FROM picked
"""

RECOMMEND_SQL = f"""
WITH {SERVING_CTE}
SELECT request_id, rank, product_id, product_name, score FROM picked
"""

RESPONSE_MAPS_SQL = f"""
WITH {SERVING_CTE}
SELECT request_id, prediction.product_name AS product_name, prediction.score AS score FROM records
"""

REQUEST_RECORD_SQL = f"""
WITH {SERVING_CTE}
SELECT request_id, basket, top_n, prediction FROM records
"""

REQUEST_OUTCOMES_SQL = f"""
WITH {SERVING_CTE},
o AS (
  SELECT CASE WHEN basket IS NULL THEN 'null_basket'
              WHEN basket NOT IN (SELECT basket FROM model_basket_factors) THEN 'unknown_basket'
              WHEN {keep_sql('top_n', 'n_cat.n')} = 0 THEN 'empty'
              ELSE 'answered' END AS outcome
  FROM req, n_cat
)
SELECT x.outcome, count(o.outcome) AS requests
FROM (VALUES ('answered'), ('empty'), ('null_basket'), ('unknown_basket')) x(outcome)
LEFT JOIN o USING (outcome) GROUP BY x.outcome
"""

RECOMMEND_EXCLUDE_SEEN_SQL = f"""
WITH {SERVING_CTE},
seen AS (SELECT DISTINCT basket, product FROM basket_lines
         WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL),
cand AS (
  SELECT r.* FROM ranked r
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.basket = r.basket AND s.product = r.product)
),
cand_rows AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY basket ORDER BY score DESC, product_id) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY basket) AS m
  FROM cand
)
SELECT o.request_id, c.rank, c.product_id, c.product AS product_name, c.score
FROM ok o JOIN cand_rows c USING (basket)
WHERE c.rank <= {keep_sql('o.top_n', 'c.m')}
"""

RECOMMEND_ALL_BASKETS_SQL = f"""
WITH cat AS (
  SELECT row_number() OVER (ORDER BY product) - 1 AS product_id, product, factors, bias
  FROM model_product_factors
),
scored AS (
  SELECT b.basket, c.product_id, c.product, c.bias + {dot_sql('b.factors', 'c.factors')} AS score
  FROM model_basket_factors b CROSS JOIN cat c
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY basket ORDER BY score DESC, product_id) AS INTEGER) AS rank
  FROM scored
)
SELECT basket, rank, product_id, product AS product_name, score FROM ranked WHERE rank <= {DEFAULT_TOP_N}
"""
