"""Estimate how much of a price cut's uplift is cannibalised from the rest of the category.

Prices vary by store, so everything is measured per store, product and week. A *baseline week*
(``is_quiet``) of a category in a store is one in which none of its products has a price cut there.
Baselines are fitted to these weeks only: the product's base level in the store, times a store-week
factor, times a category-week factor from the control stores that have no cut. If all stores cut at
once there is no control group, and the category-week factor is assumed to be neutral.

A *shelf* is one product in one store. It is processed as one row with a ``weeks`` array, whose size
is bounded by the calendar. Exploded weekly rows are only aggregated, never sorted or joined.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import TUESDAY, iso_weekday
from tillroll.functions.measures import safe_divide, revenue, sum_where
from tillroll.functions.text import is_non_empty
from tillroll.operators import require
from tillroll.operators.joins import with_group_aggregates
from tillroll.plans.products.prices import priced_sales
from tillroll.storage.scratch import Workspace, materialize

_PRODUCT_KEY = ["category_name", "jan_code"]
_STORE_PRODUCT_KEY = ["location", *_PRODUCT_KEY]
_STORE_CATEGORY_KEY = ["location", "category_name"]
_STORE_CATEGORY_WEEK_KEY = [*_STORE_CATEGORY_KEY, "week"]
# Minimum number of observed prices for the median to give the regular price despite a cut.
_MIN_PRICES = 3
# Pseudo-count, in units, that smooths demand factors towards 1 when control data is sparse.
_PRIOR_UNITS = 1.0
# Prior standard deviation of category cannibalisation rates around the chain-wide rate.
_RATE_SPREAD = 0.25


def build_shelf_weeks(
    lines: DataFrame, first_weekday: int = TUESDAY, by_shelf: bool = False
) -> DataFrame:
    """Aggregate sale lines into shelf weeks, which start on the weekday that prices change.

    Weeks without a sale are zero-filled if the store was trading and the chain carried the product.
    Prices are only observed through sales, so selection bias inflates the units of price-cut weeks.
    ``fair_units`` corrects for this by counting a line only if another also reveals the price.

    Most weeks are empty, so they outnumber the lines. ``by_shelf`` returns one row per store and
    product with a ``weeks`` array, so ``estimate_price_cut_effects`` need not regroup them.
    """
    week = F.date_sub("sale_date", F.pmod(iso_weekday("sale_date") - first_weekday, 7))
    units = F.sum("quantity")
    weekly_sales = materialize(
        require(priced_sales(lines), *_STORE_PRODUCT_KEY, "sale_date")
        .groupBy(*_STORE_PRODUCT_KEY, week.alias("week"))
        .agg(
            units.alias("units"),
            F.when(F.count("*") > 1, units).otherwise(0).alias("fair_units"),
            safe_divide(F.sum(revenue()), units).alias("price"),
        )
    )
    product_date_ranges = weekly_sales.groupBy(*_PRODUCT_KEY).agg(
        F.min("week").alias("first"), F.max("week").alias("last")
    )
    trading_weeks = weekly_sales.groupBy("location").agg(
        F.sort_array(F.collect_set("week")).alias("weeks")
    )
    available_weeks = F.filter(
        "weeks", lambda week: week.between(F.col("first"), F.col("last"))
    )
    week_entry = F.struct("week", F.struct("units", "fair_units", "price"))

    def zero_fill_week(week: Column) -> Column:
        metrics = F.col("by_week")[week]
        unit_counts = (
            F.coalesce(metrics[name], F.lit(0)).alias(name)
            for name in ("units", "fair_units")
        )
        return F.struct(
            week.alias("week"), *unit_counts, metrics["price"].alias("price")
        )

    shelves = (
        weekly_sales.groupBy(*_STORE_PRODUCT_KEY)
        .agg(F.map_from_entries(F.collect_list(week_entry)).alias("by_week"))
        .join(product_date_ranges, _PRODUCT_KEY)
        .join(trading_weeks, "location")
    )
    weeks = F.transform(available_weeks, zero_fill_week)
    return shelves.select(
        *_STORE_PRODUCT_KEY, weeks.alias("weeks") if by_shelf else F.inline(weeks)
    )


def deduplicate_shelf_weeks(shelf_weeks: DataFrame) -> DataFrame:
    """Deduplicate the ``shelf_weeks`` table and aggregate it per store, product and week.

    Units are net of returns. Of several positive prices, the one with the highest quantity is used.
    """
    is_priced = F.col("unit_price") > 0
    return (
        require(shelf_weeks, *_STORE_PRODUCT_KEY, "week_start", "quantity")
        .filter(is_non_empty("jan_code"))
        .distinct()
        # The weekly aggregation and the later grouping by shelf share this one shuffle.
        .repartition(*_STORE_PRODUCT_KEY)
        .groupBy(*_STORE_PRODUCT_KEY, F.col("week_start").alias("week"))
        .agg(
            F.sum("quantity").alias("units"),
            F.max(F.when(is_priced, F.array("quantity", "unit_price")))[1].alias(
                "price"
            ),
        )
        .withColumn("fair_units", F.col("units"))
    )


def estimate_price_cut_effects(
    shelf_weeks: DataFrame, min_discount: float = 0.08
) -> DataFrame:
    """Estimate each discounted product's unit uplift and the units cannibalised from its category.

    A price cut is a weekly price at least ``min_discount`` below the product's median for that
    store and year. ``extra_units`` is the uplift of those ``cut_weeks`` over their
    ``baseline_units``; both are null if the product was never observed in a baseline week.

    ``cannibalisation_rate``, from 0 to 1, is the units lost by the other products in the same store
    and week, per unit of uplift. A single product has too few cuts for an estimate, so there is one
    rate per category, shrunk towards the chain-wide rate according to its uncertainty.
    ``rate_error`` is its standard error. Both are null where cuts produced no uplift.

    ``shelf_weeks`` has a row per store, product and week, or per-shelf arrays as returned by
    ``build_shelf_weeks``.
    """
    with Workspace() as workspace:
        shelf_discounts = workspace.store(
            _with_discounts(_collect_weeks_by_shelf(shelf_weeks))
        )
        flagged_shelves = workspace.store(
            _with_price_cut_flags(shelf_discounts, min_discount, workspace)
        )
        affected_weeks = materialize(
            _estimate_affected_week_baselines(
                flagged_shelves,
                _fit_week_factors(flagged_shelves, workspace),
                workspace,
            )
        )
    product_effects = (
        affected_weeks.filter("is_cut")
        .groupBy(*_PRODUCT_KEY)
        .agg(
            F.count_distinct("location").alias("stores"),
            F.count("*").alias("cut_weeks"),
            F.avg("discount").alias("mean_discount"),
            F.sum("units").alias("units"),
            F.sum("baseline").alias("baseline_units"),
            F.sum(F.col("fair_units") - F.col("baseline")).alias("extra_units"),
        )
    )
    rates = _shrink_category_rates(
        materialize(_estimate_category_rates(affected_weeks))
    )
    cannibalised_units = F.greatest("extra_units", F.lit(0.0)) * F.col(
        "cannibalisation_rate"
    )
    return product_effects.join(rates, "category_name", "left").withColumn(
        "cannibalised_units", cannibalised_units
    )


def _collect_weeks_by_shelf(shelf_weeks: DataFrame) -> DataFrame:
    """Return one row per shelf with an array of its ``weeks``."""
    if "week" not in shelf_weeks.columns:
        return shelf_weeks
    week_entries = F.collect_list(F.struct("week", "units", "fair_units", "price"))
    return (
        require(shelf_weeks, "week")
        .groupBy(*_STORE_PRODUCT_KEY)
        .agg(F.sort_array(week_entries).alias("weeks"))
    )


def _with_discounts(shelves: DataFrame) -> DataFrame:
    """Replace each week's price with its ``discount`` off the shelf's median price that year."""

    def get_sorted_prices(year: Column) -> Column:
        priced_weeks = F.filter(
            "weeks",
            lambda entry: entry.price.isNotNull() & (F.year(entry.week) == year),
        )
        return F.sort_array(priced_weeks["price"])

    def median(prices: Column) -> Column:
        count = F.size(prices)
        lower, upper = (F.get(prices, F.shiftright(n, 1)) for n in (count - 1, count))
        return F.when(count >= _MIN_PRICES, lower / 2 + upper / 2)

    def compute_discounts(regular_prices: Column) -> Column:
        return _transform_weeks(
            lambda entry: {
                "discount": 1 - entry.price / regular_prices[F.year(entry.week)]
            }
        )

    years = F.array_distinct(F.transform("weeks", lambda entry: F.year(entry.week)))
    regular_prices = F.map_from_arrays(
        years, F.transform(F.transform(years, get_sorted_prices), median)
    )
    # Wrap the medians in a one-element array so they are evaluated once per shelf, not per week.
    return shelves.select(
        *_STORE_PRODUCT_KEY,
        F.transform(F.array(regular_prices), compute_discounts)[0].alias("weeks")
    )


def _with_price_cut_flags(
    shelves: DataFrame, min_discount: float, workspace: Workspace
) -> DataFrame:
    """Add ``is_cut`` and ``is_quiet`` to each week, keeping ``discount`` only for price cuts.

    If a store's own discount is unknown, a cut is inferred by majority vote of the other stores.
    Such a cut is observable without a sale, so its units need no correction for selection bias.
    """

    def vote(discount: Column) -> Column:
        return (
            F.when(discount >= min_discount, 1)
            .when(discount < min_discount, -1)
            .otherwise(0)
        )

    def classify_week(entry: Column) -> dict[str, Column]:
        is_cut = entry.discount >= min_discount
        is_majority_cut = F.col("votes")[entry.week] > vote(entry.discount)
        return {
            "fair_units": F.when(is_majority_cut, entry.units).otherwise(
                entry.fair_units
            ),
            "discount": F.when(is_cut, entry.discount),
            "is_cut": F.coalesce(is_cut, is_majority_cut, F.lit(False)),
        }

    def with_baseline_flag(entry: Column) -> Column:
        return entry.withField("is_quiet", F.col("cuts")[entry.week].isNull())

    # Drop weeks with no votes or a negative total: no store could see a majority cut in them.
    votes = (
        shelves.select(*_PRODUCT_KEY, F.inline("weeks"))
        .transform(require, "discount")
        .groupBy(*_PRODUCT_KEY, "week")
        .agg(F.sum(vote(F.col("discount"))).alias("votes"))
        .filter(F.col("votes") >= 0)
    )
    shelves = shelves.join(
        _build_weekly_lookup(votes, _PRODUCT_KEY, "votes", workspace),
        _PRODUCT_KEY,
        "left",
    )
    shelves = shelves.select(
        *_STORE_PRODUCT_KEY, _transform_weeks(classify_week).alias("weeks")
    )
    cut_counts = (
        shelves.select(
            *_STORE_CATEGORY_KEY,
            F.inline(F.filter("weeks", lambda entry: entry.is_cut))
        )
        .groupBy(*_STORE_CATEGORY_WEEK_KEY)
        .agg(F.count("*").alias("cuts"))
    )
    shelves = shelves.join(
        _build_weekly_lookup(cut_counts, _STORE_CATEGORY_KEY, "cuts", workspace),
        _STORE_CATEGORY_KEY,
        "left",
    )
    return shelves.select(
        *_STORE_PRODUCT_KEY, F.transform("weeks", with_baseline_flag).alias("weeks")
    )


def _transform_weeks(derive_fields: Callable[[Column], dict[str, Column]]) -> Column:
    """Rebuild each of a shelf's weeks from its date, units and the output of ``derive_fields``."""

    def rebuild_entry(entry: Column) -> Column:
        fields = {
            name: entry[name] for name in ("week", "units", "fair_units")
        } | derive_fields(entry)
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform("weeks", rebuild_entry)


def _build_weekly_lookup(
    df: DataFrame, keys: list[str], value_column: str, workspace: Workspace
) -> DataFrame:
    """Map week to ``value_column`` per ``keys``, materialized so that Spark knows its size."""
    by_week = F.map_from_entries(F.collect_list(F.struct("week", value_column)))
    return workspace.store(df.groupBy(*keys).agg(by_week.alias(value_column)))


def _baseline_weeks() -> Column:
    return F.filter("weeks", lambda entry: entry.is_quiet)


def _array_sum(values: Column) -> Column:
    """Sum an array like SQL ``sum``: ignore nulls, and return null if there are no values."""
    initial_value = F.lit(None).cast("double")
    return F.aggregate(
        values, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def _estimate_affected_week_baselines(
    shelves: DataFrame, factors: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the weeks affected by a cut, with ``baseline`` as the expected units without it.

    ``stretch`` is the shelf's factor-weighted ratio of all weeks to baseline weeks. The higher it
    is, the less certain the baseline.
    """

    def sum_factors(weeks: Column | str) -> Column:
        return _array_sum(F.transform(weeks, lambda entry: F.col("factor")[entry.week]))

    base_level = safe_divide(_array_sum(_baseline_weeks()["units"]), "quiet_factors")
    affected_weeks = F.inline(F.filter("weeks", lambda entry: ~entry.is_quiet))
    return (
        shelves.join(
            _build_weekly_lookup(factors, _STORE_CATEGORY_KEY, "factor", workspace),
            _STORE_CATEGORY_KEY,
        )
        .withColumn("quiet_factors", sum_factors(_baseline_weeks()))
        .withColumns(
            {
                "level": base_level,
                "stretch": safe_divide(sum_factors("weeks"), "quiet_factors"),
            }
        )
        .select(*_STORE_PRODUCT_KEY, "level", "factor", "stretch", affected_weeks)
        .withColumn("baseline", F.col("level") * F.col("factor")[F.col("week")])
        .drop("level", "factor", "is_quiet")
    )


def _fit_week_factors(shelves: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit a multiplicative demand ``factor`` per store, category and week.

    Uses iterative proportional fitting: the factors start at the chain-wide demand index for the
    week, and are then scaled to match baseline-week units along each margin in turn.
    """

    def smoothed_ratio(actual: Column, expected: Column) -> Column:
        numerator, denominator = (
            F.greatest(units, F.lit(0)) + _PRIOR_UNITS for units in (actual, expected)
        )
        return numerator / denominator

    baseline_week_units = F.array_compact(_baseline_weeks()["units"])
    cells = workspace.store(
        shelves.withColumn(
            "usual",
            safe_divide(_array_sum(baseline_week_units), F.size(baseline_week_units)),
        )
        .select(*_STORE_CATEGORY_KEY, "usual", F.inline("weeks"))
        .groupBy(*_STORE_CATEGORY_WEEK_KEY)
        .agg(*(sum_where("is_quiet", name).alias(name) for name in ("units", "usual")))
    )
    chain_factor = smoothed_ratio(F.sum("units"), F.sum("usual")).alias("factor")
    cells = with_group_aggregates(cells, ["week"], chain_factor, spread_by="location")
    store_category_window = Window.partitionBy("location", "category_name")
    category_week_window = Window.partitionBy("category_name", "week")
    store_week_window = Window.partitionBy("location", "week")
    actual = F.sum("units")
    expected = F.sum(F.col("usual") * F.col("factor"))
    for window in (
        store_category_window,
        category_week_window,
        store_category_window,
        store_week_window,
    ):
        scale = smoothed_ratio(actual.over(window), expected.over(window))
        cells = cells.withColumn("factor", F.col("factor") * scale)
    return cells.select(*_STORE_CATEGORY_WEEK_KEY, "factor")


def _estimate_category_rates(affected_weeks: DataFrame) -> DataFrame:
    """Estimate each category's ``extra`` units, unpooled ``rate`` and the rate's ``variance``.

    A store's weeks share the same baseline error, so the variance is inflated by ``stretch``.
    """
    is_cut = F.col("is_cut")
    store_weeks = (
        require(affected_weeks, "baseline")
        .groupBy(*_STORE_CATEGORY_WEEK_KEY)
        .agg(
            sum_where(is_cut, F.col("fair_units") - F.col("baseline")).alias("extra"),
            sum_where(~is_cut, F.col("baseline") - F.col("units")).alias("lost"),
            F.avg("stretch").alias("stretch"),
        )
    )
    uplift = F.col("extra")
    loss = F.col("lost")
    count = F.count("*")
    rate = safe_divide(F.sum(loss), F.sum(uplift))
    loss_sum_sq, cross_product_sum, uplift_sum_sq = (
        F.sum(F.col("stretch") * x) for x in (loss**2, loss * uplift, uplift**2)
    )
    residual_sum_sq = F.greatest(
        loss_sum_sq - 2 * rate * cross_product_sum + rate**2 * uplift_sum_sq, F.lit(0.0)
    )
    variance = safe_divide(residual_sum_sq * count, (count - 1) * F.sum(uplift) ** 2)
    return (
        store_weeks.groupBy("category_name")
        .agg(
            F.sum(uplift).alias("extra"), rate.alias("rate"), variance.alias("variance")
        )
        .filter(uplift > 0)
        .fillna({"variance": _RATE_SPREAD**2})
    )


def _shrink_category_rates(rates: DataFrame) -> DataFrame:
    """Shrink each category's rate towards the chain-wide rate; noisier estimates shrink more."""
    uplift = F.col("extra")
    total_variance = F.col("variance") + _RATE_SPREAD**2
    chain_estimate = F.struct(
        safe_divide(F.sum(uplift * F.col("rate")), F.sum(uplift)).alias("rate"),
        safe_divide(F.sum(uplift**2 * total_variance), F.sum(uplift) ** 2).alias(
            "variance"
        ),
    )
    category_weight = _RATE_SPREAD**2 / total_variance
    rate = category_weight * F.col("rate") + (1 - category_weight) * F.col("chain.rate")
    variance = category_weight * F.col("variance") + (1 - category_weight) ** 2 * F.col(
        "chain.variance"
    )
    return rates.withColumn("chain", rates.select(chain_estimate).scalar()).select(
        "category_name",
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), rate)).alias("cannibalisation_rate"),
        F.sqrt(variance).alias("rate_error"),
    )
