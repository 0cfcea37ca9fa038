import random
import re
from fractions import Fraction
from itertools import pairwise
from textwrap import fill, indent

import pytest
from pyspark.sql import functions as F

from tests.comparing import physical_plan
from tests.llm.helpers import (
    collect_by_id,
    random_words,
    uses_python_udf,
    read_table_rows,
)
from tillroll.llm import jobs
from tillroll.llm.licence_templates import TEMPLATES, LicenceTemplate
from tillroll.llm.licences import with_licences

PROSE = " ".join(random_words(0, 300))
NOTICES = {
    "All rights reserved.": "LicenseRef-all-rights-reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
}


def test_job_detects_notices_without_python_udf_or_shuffle(spark, data_dir):
    scanned_df = jobs.scan_licences(spark, data_dir("sf0.01"))
    expected = {
        row["doc_id"]: sorted(
            map(NOTICES.get, NOTICES.keys() & row["text"].split("\n"))
        )
        for row in read_table_rows(data_dir("sf0.01"), "documents")
    }
    assert {
        doc_id: row.licences for doc_id, row in collect_by_id(scanned_df).items()
    } == expected
    assert not uses_python_udf(scanned_df) and "Exchange" not in physical_plan(
        scanned_df
    )


def test_distinguishes_all_templates(documents):
    actual = collect_by_id(
        with_licences(
            documents([f"{PROSE}\n\n{template.text}\n\nEnd" for template in TEMPLATES])
        )
    )
    assert [actual[i][3:] for i in range(len(actual))] == [
        (*template[:2], 1.0) for template in TEMPLATES
    ]


def test_detects_notices_in_sentences_comments_and_long_texts(documents):
    mit_words = max(
        (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
    ).split()
    comment = "\n".join(
        f" * {' '.join(mit_words[start : start + 8])}"
        for start in range(0, len(mit_words), 8)
    )
    cases = {
        f"{PROSE}. DISTRIBUTED UNDER THE MIT LICENCE! {PROSE}": ["MIT"],
        f"/* {PROSE}\r\n *\r\n{comment.replace('charge', 'cost')}\n */\n{PROSE}": [
            "MIT"
        ],
        f"{PROSE * 300}\nLicensed under CC BY 4.0\nReleased under ISC": [
            "CC-BY-4.0",
            "ISC",
        ],
        "They were licensed under the old rules to sell all rights to the film.": [],
        "": [],
        None: [],
    }
    actual = collect_by_id(with_licences(documents(cases)))
    assert [actual[i].licences for i in range(len(cases))] == list(cases.values())
    assert 0.9 < actual[1].dice < 1 and actual[5][3:] == (None, None, None)


def bsd_header(licence):
    licence_text = max(
        (template.text for template in TEMPLATES if template.licence == licence),
        key=len,
    )
    paragraphs = re.split(r" (?=[123]\. |This software is provided)", licence_text)
    assert len(paragraphs) >= 4
    return "\n *\n".join(indent(fill(paragraph), " * ") for paragraph in paragraphs)


def test_detects_multi_paragraph_licence_in_long_text(documents):
    # Synthetic data: source files with BSD headers, one reworded to name its copyright holder.
    bsd2_header, bsd3_header = map(bsd_header, ["BSD-2-Clause", "BSD-3-Clause"])
    reworded_header = re.sub(r"[123]\. ", "- ", bsd3_header).replace(
        "the copyright holder", "Acme"
    )
    cases = {
        f"/*\n{bsd2_header}\n */\n{PROSE}": ["BSD-2-Clause"],
        f"{PROSE}\n/*\n{bsd3_header}\n */\n{PROSE}": ["BSD-3-Clause"],
        f"{PROSE}\n{bsd3_header}\n{bsd2_header}\n{PROSE}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        f"{PROSE}\n{reworded_header} Released under ISC {PROSE}": [
            "BSD-3-Clause",
            "ISC",
        ],
    }
    actual = collect_by_id(with_licences(documents(cases)))
    assert [actual[i].licences for i in range(len(cases))] == list(cases.values())
    assert actual[0].dice == actual[1].dice == 1


def test_detects_notice_mid_sentence(documents):
    # Synthetic data: copyright lines, plus a sentence that only shares a prefix with a notice.
    cases = {
        "Copyright 2020 Acme, licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Acme Inc, all rights reserved.": [
            "LicenseRef-all-rights-reserved"
        ],
        "This article is published under a pseudonym for good reasons.": [],
        **{
            f"It says that {template.text.rstrip('.')} and so on": [template.licence]
            for template in TEMPLATES
        },
    }
    actual = collect_by_id(
        with_licences(documents([f"{PROSE}. {case} {PROSE}" for case in cases]))
    )
    assert [actual[i].licences for i in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_pruned_search_matches_brute_force(documents, threshold):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("wxyz", k=rng.randint(2, 14))) for _ in range(312)]
    templates = [
        LicenceTemplate(f"L{i:02}", "", text) for i, text in enumerate(texts[:12])
    ]
    actual = collect_by_id(
        with_licences(documents(texts), templates=templates, threshold=threshold)
    )
    bigram_sets = [set(pairwise(text.split())) for text in texts]

    def build_candidate_sets(text, template_text):
        text_bigrams, template_bigrams = (
            list(pairwise(value.split())) for value in (text, template_text)
        )
        starts = [
            pos for pos, bigram in enumerate(text_bigrams) if bigram in template_bigrams
        ]
        return [
            set(text_bigrams),
            *(
                set(text_bigrams[start : start + len(template_bigrams)])
                for start in starts
            ),
        ]

    for doc_id, text in enumerate(texts):
        neg_dice, _, licence = min(
            (
                -Fraction(
                    2 * len(candidate_set & template_set),
                    len(candidate_set) + len(template_set),
                ),
                -len(template_set),
                template.licence,
            )
            for template, template_set in zip(templates, bigram_sets)
            for candidate_set in build_candidate_sets(text, template.text)
        )
        expected = (
            (licence, float(-neg_dice)) if -neg_dice >= threshold else (None, None)
        )
        assert (actual[doc_id].licence, actual[doc_id].dice) == expected


def test_handles_extra_columns_duplicate_rows_and_empty_input(documents):
    df = documents(["All rights reserved"]).withColumns(
        {"matches": F.lit(1), "dice": F.lit("")}
    )
    rows = with_licences(df.union(df)).collect()
    assert [(row.matches, row.dice) for row in rows] == [(1, 1.0)] * 2
    assert with_licences(documents([])).isEmpty()
