"""Plain sentences from the measures of any KPI table, one text per row.

A sentence is a template such as ``"It took {revenue:money} from {customers:count} customers."``. The part after
the colon says how the measure is written. A measure that is null takes its sentence with it.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rounded(measure: Column, digits: int, times: int = 1) -> Column:
    """Half away from zero on the decimal value."""
    return F.round(measure.cast("decimal(30,8)") * times, digits)


def _grouped(measure: Column) -> Column:
    return F.format_number(_rounded(measure, 0).cast("decimal(30,0)"), 0)


def _percent(measure: Column, times: int) -> Column:
    return F.concat(_rounded(measure, 1, times).cast("decimal(30,1)").cast("string"), F.lit("%"))


#: How measures are written; ``share`` takes 0.565, ``percent`` takes 56.5, and both read 56.5%.
STYLES = {
    "money": lambda measure: F.concat(F.lit("Rs "), _grouped(measure)),
    "count": _grouped,
    "share": lambda measure: _percent(measure, 100),
    "percent": lambda measure: _percent(measure, 1),
    "": lambda measure: measure.cast("string"),
}


def _sentence(template: str) -> tuple[Column, list[Column]]:
    """The sentence, null if one of its measures is, and the figures it quotes."""
    parts, figures = [], []
    for words, measure, style, _ in Formatter().parse(template):
        parts.append(F.lit(words))
        if measure is not None:
            parts.append(STYLES[style](F.col(measure)))
            if style:
                figures.append(parts[-1])
    text = F.concat(*parts)
    return text, [F.when(text.isNotNull(), figure) for figure in figures]


def narrative(sentences: Iterable[str]) -> tuple[Column, Column]:
    """The text of all sentences that have their measures, and the array of figures in it, in order."""
    told = [_sentence(s) for s in sentences]
    figures = F.array(*(figure for _, own in told for figure in own)).cast("array<string>")
    return F.concat_ws(" ", *(text for text, _ in told)), F.array_compact(figures)


def describe(table: DataFrame, kpi_table: str, entity_id: str, name: str, audiences: dict[str, list[str]]) -> DataFrame:
    """Each row of a KPI table in words for each audience: kpi_table, entity_id, audience, figures, text.

    ``audiences`` maps an audience to its sentences. The text begins with the row's name, or its id if that is null,
    so it is never null itself.
    """
    told = []
    for audience, sentences in audiences.items():
        text, figures = narrative(sentences)
        opening = F.concat(F.coalesce(F.col(name), F.col(entity_id), F.lit("Unnamed")), F.lit(":"))
        told.append(F.struct(F.lit(audience).alias("audience"), figures.alias("figures"),
                             F.when(text != "", F.concat_ws(" ", opening, text))
                             .otherwise(F.concat_ws(" ", opening, F.lit("nothing to report yet."))).alias("text")))
    return (table.select(F.lit(kpi_table).alias("kpi_table"), F.col(entity_id).alias("entity_id"),
                         F.explode(F.array(*told)).alias("_told"))
            .select("kpi_table", "entity_id", "_told.*"))


_CAMPAIGN = ["purchases under the offer came to {campaign_revenue:money}.",
             "Of the customers who took an interest, {redemption_rate:share} redeemed it."]
#: What executives and analysts read about a row of the campaign summary.
CAMPAIGN_SENTENCES = {
    "executive": _CAMPAIGN,
    "analyst": [*_CAMPAIGN, "Discounts cost {discount_cost:money}.", "Clicks followed {ctr:share} of impressions.",
                "Redemptions followed {conversion_rate:share} of clicks.",
                "The margin left after discounts returned {roi:share} on them."],
}
_MERCHANT = ["sales came to {revenue:money}.", "Customers who came back make up {repeat_rate:percent}."]
#: What executives and analysts read about a row of the merchant performance table.
MERCHANT_SENTENCES = {
    "executive": _MERCHANT,
    "analyst": [*_MERCHANT, "There were {transactions:count} purchases.", "They came from {customers:count} customers.",
                "A purchase was worth {avg_txn_value:money} on average.",
                "Campaigns brought {campaign_share_pct:percent} of the sales."],
}


def kpi_narratives(summary: DataFrame, performance: DataFrame) -> DataFrame:
    """Every campaign and every merchant with sales in words, for executives and for analysts."""
    return (describe(summary, "campaign_summary", "campaign_id", "campaign_name", CAMPAIGN_SENTENCES)
            .unionByName(describe(performance, "merchant_performance", "merchant_id", "merchant_name", MERCHANT_SENTENCES)))
