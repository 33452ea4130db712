"""Multiple regression of each symbol's daily returns on three macro factors."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    try_divide,
    when,
)

from barloom.functions.numeric import varies
from barloom.operators.macro import macro_change, returns_with_levels

FACTORS = {"dollar": "dollar_index", "yield": "real_yield", "equity": "equity_index"}

# Factors are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-12


def fit_macro_factor_model(
    bars: DataFrame, macro: DataFrame, min_days: int = 60
) -> DataFrame:
    """Fit an OLS regression per symbol, returning `intercept`, one beta per factor and `r_squared`.

    Covariances are computed in a single aggregation, and the betas are solved with Cramer's rule.
    All estimates are null if the factors are collinear.
    """
    factor_changes = {
        name: macro_change(lit(series)) for name, series in FACTORS.items()
    }
    daily_df = (
        returns_with_levels(bars, macro)
        .withColumns(factor_changes)
        .dropna(subset=list(FACTORS))
    )
    variables = [*FACTORS, "ret"]
    moments = daily_df.groupBy("symbol").agg(
        count("*").alias("n"),
        least(*map(varies, FACTORS)).alias("moves_vary"),
        varies("ret").alias("returns_vary"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(
            covar_pop(a, b).alias(f"cov_{a}_{b}")
            for a, b in combinations_with_replacement(sorted(variables), 2)
        ),
    )

    def determinant(columns: list[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [_covariance(r, c) for c in columns] for r in FACTORS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    cov_det = determinant(list(FACTORS))
    dollar_var, yield_var, equity_var = (_covariance(name, name) for name in FACTORS)
    is_solvable = col("moves_vary") & (
        cov_det > _SINGULARITY_TOLERANCE * dollar_var * yield_var * equity_var
    )
    betas = {
        f"beta_{name}": when(
            is_solvable,
            determinant(["ret" if other == name else other for other in FACTORS])
            / cov_det,
        )
        for name in FACTORS
    }
    fitted_mean = sum(col(f"beta_{name}") * col(f"mean_{name}") for name in FACTORS)
    explained_var = sum(
        col(f"beta_{name}") * _covariance(name, "ret") for name in FACTORS
    )
    r_squared = when(
        col("returns_vary"), try_divide(explained_var, _covariance("ret", "ret"))
    )
    return (
        moments.filter(col("n") >= min_days)
        .withColumns(betas)
        .select(
            "symbol",
            "n",
            (col("mean_ret") - fitted_mean).alias("intercept"),
            *betas,
            r_squared.alias("r_squared"),
        )
    )


def _covariance(*pair: str) -> Column:
    return col("cov_{}_{}".format(*sorted(pair)))
