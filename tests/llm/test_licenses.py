from __future__ import annotations

import random

import pytest

from rollbook.llm.license_templates import LicenseTemplate, standard_templates
from rollbook.llm.licenses import LicenseScanner
from tests.llm.corpus import replace_words, in_order, make_documents, generate_text


def best_containment(template, text):
    template_trigrams, text_trigrams = (
        list(zip(w, w[1:], w[2:])) for w in (template.split(), text.split())
    )
    template_set = set(template_trigrams)
    window_size = int(1.5 * len(template_trigrams))
    overlaps = (
        len(template_set.intersection(text_trigrams[i : i + window_size]))
        for i in range(len(text_trigrams))
    )
    return max(overlaps) / len(template_set)


def test_each_standard_template_matches_its_license():
    templates = standard_templates()
    texts = [
        f"{generate_text(n, n)}\n{t.text.upper()}\n{generate_text(9, n)}"
        for n, t in enumerate(templates)
    ]
    for template, (matches, terms) in zip(
        templates, LicenseScanner().scan_texts(texts)
    ):
        assert [(match[0], match[4]) for match in matches] == [(template.license, 1.0)]
        assert terms == template.terms


def test_altered_template_detection_matches_brute_force():
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{n}", "permissive", generate_text(n, n, "south"))
        for n in (9, 24, 45, 300)
    ]
    texts = []
    for seed in range(200):
        template_text = rng.choice(templates).text
        altered = replace_words(
            template_text, rng.randint(0, 1 + len(template_text.split()) // 9), seed
        )
        texts.append(
            f"{generate_text(rng.randrange(400), seed)} {altered} {generate_text(20, -seed)}"
        )
    actual = [
        {m[0]: m[4] for m in matches}
        for matches, _ in LicenseScanner(templates).scan_texts(texts)
    ]
    reference_scores = [
        {t.license: best_containment(t.text, text) for t in templates} for text in texts
    ]
    assert actual == [
        {name: score for name, score in scores.items() if score >= 0.8}
        for scores in reference_scores
    ]
    assert 50 < sum(map(bool, actual)) < 180


def test_adjacent_license_overrides_all_rights_reserved():
    texts = [
        "All rights reserved.",
        "All rights reserved. Released under the MIT License.",
    ]
    assert [terms for _, terms in LicenseScanner().scan_texts(texts)] == [
        "reserved",
        "permissive",
    ]


def test_scattered_phrases_do_not_match():
    template = LicenseTemplate("L", "permissive", generate_text(40, 0, "south"))
    words = template.text.split()
    scattered = f" {generate_text(30, 1)} ".join(
        " ".join(words[i : i + 12]) for i in range(0, 40, 10)
    )
    assert LicenseScanner([template]).scan_texts([scattered]) == [([], None)]


def test_reports_offsets_of_all_notices_in_long_text(spark):
    notices = ["under the MIT\n  license", "CC BY-NC 4.0", "under the MIT License"]
    text = f". \U0001f600 {generate_text(30_000, 0)} ".join(notices)
    mention = "The GNU General Public License, version 1, came first."
    matched, unmatched = in_order(
        LicenseScanner().scan(make_documents(spark, [text, mention]))
    )
    assert [text[match.start : match.end] for match in matched.licenses] == notices
    assert matched.strictest_terms == "restricted" and unmatched.licenses == []


@pytest.mark.parametrize(
    "templates", [[], [LicenseTemplate("L", "permissive", "two words")]]
)
def test_rejects_invalid_templates(templates):
    with pytest.raises(ValueError):
        LicenseScanner(templates)
