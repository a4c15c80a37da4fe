import random
import re
import string

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from heliosweep.llm import queries
from heliosweep.llm.license_rules import RULES, Rule
from heliosweep.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, sorted_rows, random_text, read

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
RULE_PATTERNS = [re.compile(f" (?:{rule.pattern})(?= )", re.ASCII) for rule in RULES]

# Synthetic license notices and their expected labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    "Photo: cc-by-nc-sa": ["cc-by", "cc-by-nc-sa"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "the GNU Affero General Public License, version 3": ["agpl-3.0"],
    "GPLv2 or (at your option) any later version": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "Permission is hereby granted,\n * free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "This code is not released under the GNU GPL. All rights reserved.": [
        "proprietary"
    ],
    "The film takes artistic license, and it is not in the public domain.": [],
    "Tous droits réservés.": ["proprietary"],
    "Wir fahren mit dem Zug; submit licenses to the public.": [],
}


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text: str | None) -> list[tuple[int, int, int, bool]]:
    """Return (start, end, rule, is_suppressed) per detection by running every rule and comparing all match pairs."""
    padded_text = f" {' '.join(split_words(text))} "
    detections = [
        (
            padded_text.count(" ", 0, match.start()),
            padded_text.count(" ", 0, match.end()),
            rule_idx,
        )
        for rule_idx, pattern in enumerate(RULE_PATTERNS)
        for match in pattern.finditer(padded_text)
    ]

    def suppresses(a: tuple, b: tuple) -> bool:
        if RULES[a[2]].priority != RULES[b[2]].priority:
            return (
                RULES[a[2]].priority > RULES[b[2]].priority
                and a[0] < b[1]
                and b[0] < a[1]
            )
        return a[2] < b[2] if a[:2] == b[:2] else a[0] <= b[0] and b[1] <= a[1]

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def expected_base_report(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (pos, label)
        for phrase, label in BASE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.fixture(scope="module")
def wordings() -> list[tuple[Rule, str]]:
    """Generate a few matching phrases for each rule."""
    examples = []
    for rule in RULES:

        @given(st.from_regex(rule.pattern.replace(r"\S", "[a-z]"), fullmatch=True))
        @settings(
            max_examples=4,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        def collect_example(phrase):
            examples.append((rule, phrase))

        collect_example()
    return examples


def test_keywords_are_in_every_match(wordings):
    assert len(RULES) >= 250
    assert all(rule.keywords <= set(phrase.split()) for rule, phrase in wordings)


@pytest.mark.parametrize(
    "pattern", ["gplv[23]", "gnu|linux", "non ?free", "free(ware )?dom", "(the )?"]
)
def test_rejects_rule_without_required_keyword(pattern):
    with pytest.raises(ValueError, match="cannot be gated"):
        Rule("label", pattern, 1, 0.5)


def test_detections_match_brute_force(spark, wordings):
    rng = random.Random(0)
    phrases = [phrase for _, phrase in wordings]
    rng.shuffle(phrases)
    fillers = [
        " ",
        " ",
        ", ",
        "\n",
        " the ",
        " 4.0 ",
        " not licensed under the ",
        " or later ",
    ]
    texts = [
        "".join(
            phrase.title() + rng.choice(fillers)
            for phrase in phrases[start : start + 12]
        )
        for start in range(0, len(phrases), 12)
    ]
    actual = dict(
        scan_licenses(documents(spark, list(enumerate(texts))))
        .select("doc_id", "detections")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert [
            (d.start, d.end, d.rule, d.is_suppressed) for d in actual[doc_id]
        ] == brute_force(text)
        assert all(
            d.words == " ".join(split_words(text)[d.start : d.end])
            for d in actual[doc_id]
        )


def test_notices_get_their_most_specific_label(spark):
    actual = (
        scan_licenses(documents(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(NOTICES.values())
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in actual)


def test_reports_base_phrases_in_sample_without_python_udfs(sample):
    result_df = queries.document_licenses(sample.spark, sample.folder)
    expected = [
        expected_base_report(row["doc_id"], row["text"])
        for row in read(sample, "documents")
    ]
    assert sorted_rows(row[:6] for row in result_df.collect()) == sorted_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_case_rows(spark, generated_code):
    long_text = f"{random_text(0, 30_000)} {'MIT license, cc by ' * 3_000} apache—license İ mİt license"
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text, "cc cc by by email", "<mit> $0 <mit>license"]
        )
    ]
    rows += [
        (None, "CC BY"),
        (None, "CC BY"),
        (None, "MIT License"),
        (0, "apache license"),
        (1, ""),
    ]
    actual = queries.license_report(documents(spark, rows)).collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        expected_base_report(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert queries.license_report(documents(spark, [])).collect() == []
