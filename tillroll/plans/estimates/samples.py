"""Sale line sampling for audits and trial runs."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillroll.operators import require
from tillroll.operators.ranking import exact_sample
from tillroll.schema import RECEIPT_KEY


def sample_receipts(
    lines: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 1
) -> DataFrame:
    """Sample ``fraction`` of each store's receipts and return all of their lines.

    Sample sizes are rounded up so that every store is represented. Sampling is uniform within each
    store and deterministic for a given ``seed``.
    """
    receipt_lines = require(lines, *RECEIPT_KEY)
    return exact_sample(
        receipt_lines, ["location"], ["sale_date", "receipt_id"], fraction, seed
    )
