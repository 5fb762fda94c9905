"""Who reviews, and what that does to ratings: pairs of reviewers who keep turning up together, and product
ratings freed from how strict each product's reviewers are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.relational import join_lookup
from shoplens.plans.cleaning import CLEAN_REVIEWS_SQL, clean_reviews
from shoplens.sources.sinks import saved

WEEK = 604_800
LEAST_MEETINGS = 3


def _meetings(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of two visit tables that agree in ``keys`` and are at most a week apart. Such visits fall in the
    same week, or the last one of a week is near the first one of the next."""
    near = right.select(*[F.col(k).alias(f"{k}_2") for k in keys], F.col("reviewer").alias("other"), F.col("first").alias("first_2"),
                        F.col("last").alias("last_2"), F.explode(F.array(*[F.col("week") + i for i in (-1, 0, 1)])).alias("near_week"))
    same = [F.col(k) == F.col(f"{k}_2") for k in keys]
    apart = F.greatest(F.col("first_2") - F.col("last"), F.col("first") - F.col("last_2"))
    return left.join(near, [*same, F.col("week") == F.col("near_week"), apart <= WEEK])


def coordinated_reviewers(reviews: DataFrame, products: DataFrame, least: int = LEAST_MEETINGS) -> DataFrame:
    """Pairs of reviewers who reviewed at least ``least`` of the same products within a week of each other.

    Popular products bring nearly everyone together, so products are ordered by how many meetings they could
    cause. The quietest product on which such a pair meets is followed by ``least - 1`` others in both
    reviewers' lists. It is thus never among the busiest ``least - 1`` products of either, and pairs are looked for
    without those. The pairs found are then looked up on the products left out. Reviews without a reviewer
    take no part; those without a time count as reviewed products only.
    """
    seen = clean_reviews(reviews, products).where(F.col("reviewerID").isNotNull())
    time = F.col("unixReviewTime")
    visits = saved(seen.groupBy(F.col("reviewerID").alias("reviewer"), "asin", F.floor(time / WEEK).alias("week"))
                   .agg(F.min(time).alias("first"), F.max(time).alias("last")), "reviewer-visits")
    busy = (visits.where(F.col("week").isNotNull()).groupBy("asin", "week").agg(F.count(F.lit(1)).cast("double").alias("n"))
            .groupBy(F.col("asin").alias("product")).agg(F.sum(F.col("n") * F.col("n")).alias("crowd")))
    reviewed = visits.select("reviewer", "asin").distinct()
    numbers = saved(reviewed.groupBy("reviewer").agg(F.count(F.lit(1)).alias("n_products")), "reviewer-products")
    active = numbers.where(F.col("n_products") >= least).select(F.col("reviewer").alias("active"))
    ranked = join_lookup(join_lookup(reviewed, active, "reviewer", "active", "left_semi"), busy, "asin", "product", "inner")
    place = F.row_number().over(Window.partitionBy("reviewer").orderBy(F.desc("crowd"), F.desc("asin")))
    left_out = ranked.select(F.col("reviewer").alias("who"), F.col("asin").alias("what"), (place < least).alias("left_out"))
    visits = saved(visits.where(F.col("week").isNotNull())
                   .join(left_out, (F.col("reviewer") == F.col("who")) & (F.col("asin") == F.col("what"))).drop("who", "what"), "ranked-visits")

    quiet = visits.where(~F.col("left_out"))
    met = saved(_meetings(quiet, quiet, ["asin"]).where(F.col("reviewer") < F.col("other")).select("reviewer", "other", "asin").distinct(), "meetings")
    pairs = met.select("reviewer", "other").distinct()
    both_ways = pairs.union(pairs.select("other", "reviewer")).select(F.col("reviewer").alias("who"), F.col("other").alias("partner"))
    probes = (visits.where("left_out").join(both_ways, F.col("reviewer") == F.col("who"))
              .select(F.col("reviewer").alias("prober"), F.col("partner").alias("reviewer"), "asin", "week", "first", "last"))
    more = (_meetings(probes, visits, ["reviewer", "asin"])
            .select(F.least("prober", "reviewer").alias("reviewer"), F.greatest("prober", "reviewer").alias("other"), "asin"))
    found = (met.union(more).distinct().groupBy("reviewer", "other").agg(F.count(F.lit(1)).alias("n_met"))
             .where(F.col("n_met") >= least))
    for end in ("reviewer", "other"):
        found = join_lookup(found, numbers.select(F.col("reviewer").alias(f"key_{end}"), F.col("n_products").alias(f"n_{end}")), end, f"key_{end}", "inner")
    return found.select(F.col("reviewer").alias("reviewer_a"), F.col("other").alias("reviewer_b"), "n_met",
                        (F.col("n_met") / F.least("n_reviewer", "n_other")).alias("share"))


#: How strongly few ratings are drawn towards the mean: as if each reviewer and product had this many average ones.
PULL = 5.0
#: Most that the ratings of all products together may be off.
TOLERANCE = 1e-5
MOST_STEPS = 200


def fair_product_ratings(reviews: DataFrame, products: DataFrame, pull: float = PULL, tolerance: float = TOLERANCE) -> DataFrame:
    """Per rated product its mean rating, and the rating it would have if all reviewers were equally strict.

    A rating is the overall mean plus one number for its reviewer and one for its product. These
    are chosen to fit all ratings best, with ``pull`` times the sum of their squares added. Given the products'
    numbers, each reviewer's follows directly, which leaves one linear equation per product. Conjugate gradients solve them: a
    step adds up the products' numbers per reviewer and the reviewers' per product. The
    equations' smallest eigenvalue is at least ``pull``, so what is left of them bounds the error. Ratings
    without a reviewer count as those of a reviewer of average strictness.
    """
    stars = clean_reviews(reviews, products).where(F.col("overall").isNotNull())
    cells = saved(stars.groupBy("reviewerID", "asin").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("stars")), "rating-cells")
    mean = cells.agg(F.try_divide(F.sum("stars"), F.sum("n"))).first()[0] or 0.0
    known = cells.where(F.col("reviewerID").isNotNull())
    strict = (known.groupBy(F.col("reviewerID").alias("who"))
              .agg((F.sum("n") + pull).alias("weight"), F.sum(F.col("stars") - mean * F.col("n")).alias("above")))
    # Each cell with its reviewer's weight, so that no step has to look it up again.
    cells_by = saved(join_lookup(known, strict, "reviewerID", "who", "inner")
                     .select("reviewerID", "asin", "n", (F.col("n") / F.col("weight")).alias("part"), (F.col("above") * F.col("n") / F.col("weight")).alias("due")),
                     "weighed-cells")

    def through_reviewers(state: DataFrame) -> DataFrame:
        """What the products' directions ``p`` add to each other through shared reviewers."""
        of = state.select(F.col("asin").alias("product"), "p")
        sums = (join_lookup(cells_by, of, "asin", "product", "inner").groupBy(F.col("reviewerID").alias("who"))
                .agg(F.sum(F.col("n") * F.col("p")).alias("sum")))
        return (join_lookup(cells_by, sums, "reviewerID", "who", "inner").groupBy(F.col("asin").alias("product"))
                .agg(F.sum(F.col("part") * F.col("sum")).alias("shared")))

    due = cells_by.groupBy(F.col("asin").alias("product")).agg(F.sum("due").alias("due"))
    totals = cells.groupBy("asin").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    rest = F.col("stars") - mean * F.col("n") - F.coalesce("due", F.lit(0.0))
    weight = F.col("n") + pull
    state = saved(totals.join(due, F.col("asin") == F.col("product"), "left")
                  .select("asin", "n", "stars", F.lit(0.0).alias("x"), rest.alias("r"), (rest / weight).alias("p")), "fair-ratings")
    for _ in range(MOST_STEPS):
        size = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
        if size ** 0.5 <= pull * tolerance:
            break
        image = weight * F.col("p") - F.coalesce("shared", F.lit(0.0))
        state = saved(state.join(through_reviewers(state), F.col("asin") == F.col("product"), "left")
                      .select("asin", "n", "stars", "x", "r", "p", image.alias("q")), "fair-ratings")
        sums = state.agg(F.sum(F.col("r") * F.col("r") / weight).alias("rr"), F.sum(F.col("p") * F.col("q")).alias("pq"),
                         F.sum(F.col("r") * F.col("q") / weight).alias("rq"), F.sum(F.col("q") * F.col("q") / weight).alias("qq")).first()
        step = sums.rr / sums.pq
        left = max(0.0, sums.rr - 2 * step * sums.rq + step * step * sums.qq)
        state = (state.select("asin", "n", "stars", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("q")).alias("r"), "p")
                 .withColumn("p", F.col("r") / weight + left / sums.rr * F.col("p")))
    else:
        raise ArithmeticError(f"fair ratings are still off after {MOST_STEPS} steps")
    return state.select("asin", F.col("n").alias("n_ratings"), (F.col("stars") / F.col("n")).alias("mean_rating"),
                        (F.col("x") + mean).alias("fair_rating"))


COORDINATED_REVIEWERS_SQL = f"""
WITH r AS (SELECT DISTINCT reviewerID, asin, unixReviewTime AS t FROM ({CLEAN_REVIEWS_SQL}) WHERE reviewerID IS NOT NULL),
n AS (SELECT reviewerID, count(DISTINCT asin) AS n FROM r GROUP BY reviewerID),
met AS (
  SELECT a.reviewerID AS reviewer_a, b.reviewerID AS reviewer_b, count(DISTINCT a.asin) AS n_met
  FROM r a JOIN r b ON a.asin = b.asin AND a.reviewerID < b.reviewerID AND abs(a.t - b.t) <= 604800
  GROUP BY ALL HAVING n_met >= 3)
SELECT reviewer_a, reviewer_b, n_met, n_met / least(x.n, y.n) AS share
FROM met JOIN n x ON x.reviewerID = reviewer_a JOIN n y ON y.reviewerID = reviewer_b
"""
