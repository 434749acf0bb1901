import re

import pytest

from tests.llm.support import ascii_lower, documents, random_text
from tests.support import assert_same_rows
from tripleweave.llm.license_templates import NOTICES, Template
from tripleweave.llm.licenses import scan_licenses
from tripleweave.llm.queries import license_report

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def reference_mention_stats(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    mentions = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in mentions]
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted({label for _, label in mentions})),
    )


def best_matches(spark, texts, *args):
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), *args)
        .orderBy("doc_id")
        .collect()
    )
    return [
        {
            match.label: match.score
            for match in sorted(row.matches, key=lambda match: match.score)
        }
        for row in rows
    ]


def test_detects_all_exact_phrase_mentions(spark, mixed, tmp_path):
    texts = [
        "cc cc BY by CC_by cc by",
        "all rights\n\nRESERVED",
        "all rights\xa0reserved",
        "by cc",
        "general public",
        "écc by",
    ]
    rows = mixed + list(
        enumerate(
            [
                *texts,
                random_text(0, 30_000) + " General-Public-License",
                "cc by " * 2000,
            ]
        )
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in report],
        [(row[0], *reference_mention_stats(row[1])) for row in rows],
    )
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_each_notice_matches_only_its_own_label(spark):
    texts = [
        f"{random_text(1, 20)} {re.sub(r'[][]', '', notice.text)} {random_text(2, 20)}"
        for notice in NOTICES
    ]
    assert best_matches(spark, texts, NOTICES) == [
        {notice.label: 1.0} for notice in NOTICES
    ]


def test_matching_tolerates_small_edits_but_requires_aligned_key_phrases(spark):
    # The license text is intentionally modified.
    mit_grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction'
    )
    edited, missing_phrase, scattered_phrases, phrases_only = best_matches(
        spark,
        [
            mit_grant.replace("any person", "any natural or legal person").replace(
                "files", "pages"
            ),
            mit_grant.replace("free of charge", "for a fee"),
            mit_grant.replace("to deal", random_text(0, 30)),
            f"Permission is hereby granted, free of charge, {random_text(0, 20)} without restriction",
        ],
    )
    assert (
        0.8 < edited["mit"] < 1
        and missing_phrase == scattered_phrases == phrases_only == {}
    )


def test_rare_words_have_higher_weight(spark):
    texts = ["common key", "key rare"] + ["common"] * 50
    missing_rare, missing_common = best_matches(
        spark, texts, [Template("own", "common [key] rare")], 0.0
    )[:2]
    assert missing_rare["own"] < 0.6 and missing_common["own"] > 0.85


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), [Template("own", "nothing marked")])
