"""Extract the main text of web pages by comparing pages from the same host.

Each host's pages are hash-partitioned into cohorts of a few dozen. Wrapper induction and extraction
run in the same task for each cohort. Every page is therefore parsed once and contributes to a
wrapper, and even the largest host is distributed across as many tasks as needed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import to_python_strings
from tillroll.llm.columns import extract_host, text_or_empty, unpack_columns
from tillroll.llm.html_tree import parse_html
from tillroll.llm.wrappers import Wrapper
from tillroll.operators.joins import broadcast_if_small
from tillroll.storage.scratch import materialize


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    url_col: str = "url",
    page_id_col: str = "page_id",
    pages_per_cohort: int = 64,
    bytes_per_cohort: int = 8 * 2**20,
) -> DataFrame:
    """Replace ``html_col`` with the extracted main ``text`` and its length, ``n_chars``.

    A cohort holds about ``pages_per_cohort`` pages, or fewer if they exceed ``bytes_per_cohort``.
    Null or empty HTML yields empty text. A page that has no host, or is the only page on its host,
    is extracted using only its own structure. Duplicate rows are preserved.
    """
    keyed_pages = pages.select(
        F.struct("*").dropFields(html_col).alias("row"),
        text_or_empty(extract_host(url_col)).alias("host"),
        text_or_empty(html_col).alias("html"),
        F.xxhash64(page_id_col, url_col, html_col).alias("key"),
    )
    cohorts_needed = F.greatest(
        F.count("*") / pages_per_cohort,
        F.sum(F.octet_length("html")) / bytes_per_cohort,
    )
    cohort_counts = keyed_pages.groupBy("host").agg(
        F.ceil(cohorts_needed).alias("cohorts")
    )
    large_hosts = broadcast_if_small(
        materialize(cohort_counts.filter(F.col("cohorts") > 1))
    )
    extracted = (
        keyed_pages.join(large_hosts, "host", "left")
        .withColumn("cohort", F.zeroifnull(F.pmod("key", "cohorts")))
        .groupBy("host", "cohort")
        .applyInArrow(
            _extract_cohort, keyed_pages.select("row").schema.add("text", "string")
        )
    )
    return unpack_columns(
        extracted.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        "n_chars",
    )


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    # Alignment depends on page order, so sort to make it deterministic after the shuffle.
    cohort = cohort.sort_by("key")
    trees = [parse_html(html) for html in to_python_strings(cohort["html"])]
    if cohort["host"][0].as_py():
        texts = map(Wrapper(trees).main_text, range(len(trees)))
    else:
        texts = (Wrapper([tree]).main_text(0) for tree in trees)
    return pa.table({"row": cohort["row"], "text": pa.array(texts, pa.string())})
