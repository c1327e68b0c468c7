"""Build the dashboard reports from the published fact tables only, and export them as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginlens.functions.numbers import to_money
from marginlens.operators import audiences, campaigns, channels, trends
from marginlens.operators.assembly import union_with_labels
from marginlens.operators.facts import TOTAL_NAMES
from marginlens.shop import PublishedShop
from marginlens.sources.stored import Run, read_published

# The column used as the row label in each report.
REPORT_LABEL_COLUMNS = {
    "channel_profitability": "channel",
    "weekly_kpis": "week_label",
    "campaign_funnel": "campaign_id",
    "new_vs_returning": "user_type",
    "device_channel_matrix": "channel",
}


def refresh_dashboard(
    spark: SparkSession, facts_dir: str, output_dir: str
) -> dict[str, dict]:
    """Replace all five reports under `output_dir` together, and return their shapes."""
    shop = PublishedShop(spark, facts_dir)
    run = Run(spark, output_dir, "csv")
    campaign_days = shop.campaign_days
    outcomes = shop.outcomes("device", "channel")
    run.write_all(
        channel_profitability=lambda: channels.compute_profitability(campaign_days),
        weekly_kpis=lambda: trends.weekly_kpis(campaign_days),
        campaign_funnel=lambda: campaigns.build_funnel(
            campaigns.aggregate_campaigns(campaign_days)
        ),
        new_vs_returning=lambda: audiences.new_vs_returning(outcomes),
        device_channel_matrix=lambda: audiences.device_channel_matrix(outcomes),
    )
    run.publish()
    return run.reports


def read_headline_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read spend, sales and ROAS for every published report row. Missing metrics are null."""

    def read_report(name: str) -> DataFrame:
        report_df = read_published(spark, output_dir, name)
        renamed_df = report_df.withColumnsRenamed(
            {**TOTAL_NAMES, "order_count": "total_orders"}
        )
        return renamed_df.withColumns(
            {
                "label": col(REPORT_LABEL_COLUMNS[name]),
                "total_revenue": to_money("total_revenue"),
            }
        )

    measures = ["total_spend", "total_orders", "total_revenue", "total_margin", "roas"]
    reports = union_with_labels(
        "report", {name: read_report(name) for name in REPORT_LABEL_COLUMNS}
    )
    return reports.select("report", "label", "device", *measures)
