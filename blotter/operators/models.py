"""Per-beat weekly models fitted for every beat at once.

Inputs are weekly panels ``(area, week, temp_mean, n)``. Each model is a
window over ``area`` (one shuffle) followed by a grouped aggregate on the same
partitioning, so scoring the training weeks needs no second shuffle. Beats are
small groups (one row per week of the span); no data passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _per_area() -> Window:
    return Window.partitionBy("area")


def scale_unit(weekly: DataFrame, col: str = "temp_mean", out: str = "x_scaled") -> DataFrame:
    """Divide by the beat's sample standard deviation without centring; null if undefined."""
    s = F.stddev_samp(col).over(_per_area())
    return weekly.withColumn(out, F.try_divide(F.col(col), s))


def standardize(weekly: DataFrame, col: str = "temp_mean", out: str = "x_std") -> DataFrame:
    """Centre on the beat's mean and divide by its sample standard deviation."""
    m = F.avg(col).over(_per_area())
    s = F.stddev_samp(col).over(_per_area())
    return weekly.withColumn(out, F.try_divide(F.col(col) - m, s))


def _scored(weekly: DataFrame, intercept: bool) -> DataFrame:
    x, y = F.col("temp_mean"), F.col("n")
    if intercept:
        slope = F.regr_slope(y, x).over(_per_area())
        icpt = F.regr_intercept(y, x).over(_per_area())
    else:
        slope = F.try_divide(F.sum(y * x).over(_per_area()), F.sum(x * x).over(_per_area()))
        icpt = F.lit(0.0)
    return weekly.withColumn("slope", slope).withColumn(
        "intercept", F.when(F.col("slope").isNotNull(), icpt) if intercept else icpt)


def predictions(weekly: DataFrame, intercept: bool = False) -> DataFrame:
    """Actual and fitted counts per beat and week with squared errors."""
    scored = _scored(weekly, intercept)
    pred = F.col("intercept") + F.col("slope") * F.col("temp_mean")
    return scored.select("area", "week", "temp_mean", F.col("n").alias("actual"),
                         pred.alias("predicted"),
                         F.pow(F.col("n") - pred, 2).alias("squared_error"))


def fit_linear(weekly: DataFrame, intercept: bool = False) -> DataFrame:
    """Least squares of weekly count on temperature per beat, with a next-week forecast.

    ``area, weeks, slope, intercept, train_mse, next_week, forecast``. Through
    the origin by default: slope = sum(xy) / sum(x^2), null when that is 0.
    With ``intercept`` it is ordinary least squares, null when all x are equal.
    The forecast applies the model to the last week's temperature.
    """
    scored = _scored(weekly, intercept)
    pred = F.col("intercept") + F.col("slope") * F.col("temp_mean")
    last = F.max_by(F.struct("week", "temp_mean"), "week")
    return (scored.groupBy("area")
            .agg(F.count(F.lit(1)).alias("weeks"), F.any_value("slope").alias("slope"),
                 F.any_value("intercept").alias("intercept"),
                 F.avg(F.pow(F.col("n") - pred, 2)).alias("train_mse"), last.alias("_last"))
            .select("area", "weeks", "slope", "intercept", "train_mse",
                    (F.col("_last.week") + 1).cast("int").alias("next_week"),
                    (F.col("intercept") + F.col("slope") * F.col("_last.temp_mean")).alias("forecast")))


def fit_gradient_descent(weekly: DataFrame, steps: int = 100, tolerance: float = 0.001) -> DataFrame:
    """Through-origin model on the scaled feature, fitted by full-batch gradient descent.

    Per beat with ``m`` weeks: ``z = x / s`` (``s`` the sample deviation, ``z = 0``
    when undefined or zero), ``w_0 = 0`` and
    ``w_t = w_(t-1) - sum((w_(t-1) z - y) z) / (m sqrt(t))``, stopping from step 2
    once ``|w_t - w_(t-1)| < tolerance * max(|w_t|, 1)``. The gradient only
    needs ``sum(z^2)`` and ``sum(y z)``, so the iteration is a scalar recurrence
    evaluated with ``aggregate`` over ``sequence(1, steps)`` inside the JVM.
    """
    s = F.stddev_samp("temp_mean").over(_per_area())
    z = F.coalesce(F.try_divide(F.col("temp_mean"), s), F.lit(0.0))
    rows = weekly.withColumn("z", z)
    szz = F.sum(F.col("z") * F.col("z")).over(_per_area())
    syz = F.sum(F.col("n") * F.col("z")).over(_per_area())
    m = F.count(F.lit(1)).over(_per_area())
    rows = rows.withColumn("_szz", szz).withColumn("_syz", syz).withColumn("_m", m.cast("double"))

    def step(acc, t):
        w = acc["w"]
        w_new = w - (w * F.col("_szz") - F.col("_syz")) / (F.col("_m") * F.sqrt(t.cast("double")))
        stop = (t >= 2) & (F.abs(w_new - w) < tolerance * F.greatest(F.abs(w_new), F.lit(1.0)))
        return F.when(acc["done"], acc).otherwise(
            F.struct(w_new.alias("w"), t.alias("t"), stop.alias("done")))

    init = F.struct(F.lit(0.0).alias("w"), F.lit(0).alias("t"), F.lit(False).alias("done"))
    fit = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)
    rows = rows.withColumn("_fit", fit)
    last = F.max_by(F.col("z"), "week")
    return (rows.groupBy("area")
            .agg(F.count(F.lit(1)).alias("weeks"), F.any_value("_fit").alias("_fit"),
                 F.avg(F.pow(F.col("n") - F.col("_fit.w") * F.col("z"), 2)).alias("train_mse"),
                 last.alias("_z_last"))
            .select("area", "weeks", F.col("_fit.w").alias("weight"),
                    F.col("_fit.t").cast("int").alias("iterations"), "train_mse",
                    (F.col("_fit.w") * F.col("_z_last")).alias("forecast")))


def _solve_three(m: dict, v: dict) -> list[F.Column]:
    """The solution of three linear equations, by Cramer's rule."""
    def det(a):
        return (a[0][0] * (a[1][1] * a[2][2] - a[1][2] * a[2][1]) - a[0][1] * (a[1][0] * a[2][2] - a[1][2] * a[2][0])
                + a[0][2] * (a[1][0] * a[2][1] - a[1][1] * a[2][0]))

    rows = [[m[min(i, j), max(i, j)] for j in range(3)] for i in range(3)]
    whole = det(rows)
    return [det([[v[i] if j == k else rows[i][j] for j in range(3)] for i in range(3)]) / whole for k in range(3)]


def fit_lags(weekly: DataFrame, weeks: int, train_to: int, season: int = 52) -> DataFrame:
    """Forecast each beat's next week from its own past, with the error on held-out weeks.

    ``weekly`` has ``area, week, n, violent`` for all weeks 1 to ``weeks``, zeros
    included. The count of a week is predicted from last week's count, last
    week's violent count and the count ``season`` weeks earlier, by ridge
    regression (penalty 1, free intercept) on the weeks up to ``train_to``. The
    equations are solved from each beat's sums of products, so no beat is
    gathered into a list. ``naive_mse`` is the error of repeating last week.
    """
    series = Window.partitionBy("area").orderBy("week")
    rows = weekly.select("area", "week", F.col("n").alias("y"), F.lag("n").over(series).alias("x0"),
                         F.lag("violent").over(series).alias("x1"), F.lag("n", season).over(series).alias("x2"))
    train = F.col("week").between(season + 1, train_to)
    xs, m = ["x0", "x1", "x2"], float(train_to - season)

    def total(col) -> F.Column:
        return F.sum(F.when(train, col.cast("double"))).over(_per_area())

    rows = rows.select("*", *[total(F.col(c)).alias(f"s_{c}") for c in [*xs, "y"]],
                       *[total(F.col(a) * F.col(b)).alias(f"s_{a}_{b}")
                         for i, a in enumerate(xs) for b in [*xs[i:], "y"]])

    def centred(a: str, b: str) -> F.Column:
        return F.col(f"s_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}") / m

    products = {(i, j): centred(xs[i], xs[j]) + (1.0 if i == j else 0.0) for i in range(3) for j in range(i, 3)}
    slopes = _solve_three(products, {i: centred(xs[i], "y") for i in range(3)})
    rows = rows.select("*", *[b.alias(f"b{i}") for i, b in enumerate(slopes)])
    predicted = F.col("s_y") / m
    for i, x in enumerate(xs):
        predicted = predicted + F.col(f"b{i}") * (F.col(x) - F.col(f"s_{x}") / m)
    rows = rows.select("area", "week", "y", "x0", predicted.alias("predicted"))
    held_out = F.col("week").between(train_to + 1, weeks)
    return (rows.groupBy("area")
            .agg(F.avg(F.when(held_out, F.pow(F.col("y") - F.col("predicted"), 2))).alias("test_mse"),
                 F.avg(F.when(held_out, F.pow(F.col("y") - F.col("x0"), 2))).alias("naive_mse"),
                 F.max(F.when(F.col("week") == weeks + 1, F.col("predicted"))).alias("forecast")))


def forecast_next(fitted: DataFrame, next_week: DataFrame | float) -> DataFrame:
    """Apply fitted per-beat models to a supplied next-week temperature.

    ``fitted`` comes from ``fit_linear``. ``next_week`` is either one
    temperature for every beat (a city-wide forecast) or a DataFrame of
    ``area, temp_mean`` (beats without a value get no row). Returns
    ``area, next_week, temp_mean, forecast``.
    """
    if isinstance(next_week, DataFrame):
        rows = fitted.join(next_week.select("area", "temp_mean"), "area")
    else:
        rows = fitted.withColumn("temp_mean", F.lit(float(next_week)))
    return rows.select("area", "next_week", "temp_mean",
                       (F.col("intercept") + F.col("slope") * F.col("temp_mean")).alias("forecast"))
