"""Features used to score financial health per company and period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, when

from tallyhouse.functions.cells import coalesce_zero
from tallyhouse.functions.ratios import debt_to_equity, growth, ratio
from tallyhouse.operators.frames import named
from tallyhouse.schemas import (
    ANALYSIS,
    BALANCE_SHEET,
    CASH_FLOW,
    FACT_KEY,
    PROFIT_LOSS,
    UNKNOWN,
)
from tallyhouse.sources.warehouse import Warehouse

MARKET_FEATURES = ["roe_pct", "roce_pct", "interest_coverage", "dividend_yield"]


def features(warehouse: Warehouse) -> DataFrame:
    """Compute the ``scoring_features`` columns along with each company's symbol.

    Windows are partitioned by company, so each partition has at most one row per period.
    """
    facts = warehouse.facts(
        {
            PROFIT_LOSS: ["revenue", "net_profit", "dividend_payout_pct"],
            BALANCE_SHEET: ["borrowings", "equity_capital", "reserves"],
            CASH_FLOW: ["operating_cash_flow"],
            ANALYSIS: MARKET_FEATURES,
        },
        narrow=True,
    )
    df = facts.join(warehouse.periods(), "year_id").join(
        warehouse.companies("symbol", "sector_name"), "company_id"
    )

    company_window = Window.partitionBy("company_id").orderBy("fiscal_year", "year_id")
    df = df.withColumns(
        {
            f"previous_{name}": lag(name).over(company_window)
            for name in ["revenue", "net_profit"]
        }
    )
    # Growth from a profit of exactly zero is infinite, so exclude that period from the trend.
    is_infinite_growth = expr("previous_net_profit = 0 AND net_profit != 0")
    profit_growth = coalesce_zero(growth("net_profit", "previous_net_profit"))
    df = df.withColumn("step", when(is_infinite_growth, None).otherwise(profit_growth))
    df = df.withColumn("previous_step", lag("step").over(company_window))

    feature_exprs = {
        "net_margin": ratio("net_profit", "revenue"),
        "debt_to_equity": debt_to_equity(),
        "cash_to_profit": ratio("operating_cash_flow", expr("greatest(net_profit, 0)")),
        "rev_growth": growth("revenue", "previous_revenue"),
        "profit_growth": col("step"),
        "trend_score_raw": expr(
            "coalesce((previous_step + step) / 2, step, previous_step)"
        ),
        **{
            name: col(name).cast("double")
            for name in [*MARKET_FEATURES, "dividend_payout_pct"]
        },
    }
    features_df = df.select(
        *FACT_KEY, "symbol", "fiscal_year", "sector_name", *named(feature_exprs)
    )
    return features_df.fillna(
        {"sector_name": UNKNOWN, **dict.fromkeys(feature_exprs, 0.0)}
    )


def scoring_features(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute margin, leverage, cash conversion, growth, trend and market ratio features.

    Returns one row per company and period present in all four fact tables. Growth is relative to
    the company's previous such period, regardless of gaps, and the trend is the two-period moving
    average of profit growth. Features that cannot be computed default to 0, as does cash
    conversion when net profit is not positive.
    """
    return features(Warehouse(spark, warehouse_dir)).drop("symbol")
