"""Tests that only lines matching recurring templates are dropped, allowing for variable fields."""

import random
import re
from collections import Counter, defaultdict
from hashlib import md5

import pytest

from pitchlake.llm import jobs, line_templates
from pitchlake.llm.line_templates import (
    WILDCARD,
    drop_recurring_lines,
    recurring_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    stored,
)

NAMES = ["Ada", "Bo", "Cy", "Dee", "Eli", "Flo", "Gus", "Hal"]


def parse_line(line):
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = tuple(
        WILDCARD if re.search("[0-9@]|://", token) else token for token in tokens
    )
    has_letter = any(character.isalpha() for character in "".join(masked))
    return (len(tokens), masked[:2]), masked if has_letter else tuple(tokens)


def brute_force_drop_recurring_lines(texts):
    """Apply the `drop_recurring_lines` rules in one process. Texts must be sorted by document ID."""
    parsed = {
        text: [parse_line(line) for line in text.split("\n")] for text in texts if text
    }
    support = Counter(
        (leaf, position, token)
        for lines in parsed.values()
        for leaf, tokens in set(lines)
        for position, token in enumerate(tokens)
        if token != WILDCARD
    )

    doc_frequency = Counter(line for lines in parsed.values() for line in set(lines))
    recurring_lines = [line for line, count in doc_frequency.items() if count >= 5]
    recurring_lines.sort(
        key=lambda line: (doc_frequency[line], md5(" ".join(line[1]).encode()).digest())
    )
    most_frequent_line_by_key = {
        (leaf, position, token): line_index
        for line_index, (leaf, tokens) in enumerate(recurring_lines)
        for position, token in enumerate(tokens)
        if token != WILDCARD
    }

    def infer_template(leaf, tokens):
        token_keys = [(leaf, position, token) for position, token in enumerate(tokens)]
        min_matches = -(-7 * sum(token != WILDCARD for token in tokens) // 10)
        votes = Counter(
            most_frequent_line_by_key[key]
            for key in token_keys
            if key in most_frequent_line_by_key
        )
        for line_index, count in votes.items():
            if doc_frequency[leaf, tokens] < 5 and count >= min_matches:
                return infer_template(*recurring_lines[line_index])
        supports = [support[key] for key in token_keys]
        min_support = sorted(supports)[-min_matches] if min_matches else 0
        return min_matches and tuple(
            t if n >= min_support else WILDCARD for t, n in zip(tokens, supports)
        )

    texts_by_template = defaultdict(dict)
    for text, lines in parsed.items():
        for template in filter(None, (infer_template(*line) for line in lines)):
            texts_by_template[template][text] = True

    def remove_boilerplate(text):
        lines = [
            (line, texts_by_template[infer_template(*parse_line(line))])
            for line in text.split("\n")
        ]
        is_mostly_recurring = 2 * sum(
            len(line) for line, matches in lines if len(matches) >= 5
        ) > len(text)
        return "\n".join(
            line
            for line, matches in lines
            if len(matches) < 5 or is_mostly_recurring and next(iter(matches)) == text
        )

    return [text and remove_boilerplate(text) for text in texts]


def clean_texts(spark, texts):
    return [
        row.text
        for row in collect_sorted_by_id(
            drop_recurring_lines(make_documents(spark, texts))
        )
    ]


def test_variable_fields_become_wildcards_with_or_without_digits(spark):
    bodies = [prose(seed, 60) for seed in range(8)]
    texts = [
        f"Posted by {name} in the forum at {i}:15\n{body}\n\n{i}. See https://example.com/{name}"
        for i, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    assert sorted(recurring_templates(make_documents(spark, texts)).collect()) == [
        ("<*> See <*>", 8),
        ("Posted by <*> in the forum at <*>", 8),
    ]
    rows = collect_sorted_by_id(drop_recurring_lines(make_documents(spark, texts)))
    assert [row[1:] for row in rows] == [(f"{body}\n", 4, [0, 3]) for body in bodies]


def test_drops_variants_of_recurring_line_edited_at_different_positions(spark):
    notice = "Sign up for our letter and get the news every day".split()
    variants = [
        [*notice[:i], name, *notice[i + 1 :]] for i, name in enumerate(NAMES, 2)
    ]
    dissimilar = [*notice[:7], *NAMES[:4]]
    lines = [" ".join(tokens) for tokens in [notice] * 5 + variants + [dissimilar]]
    bodies = [prose(seed, 60) for seed in range(len(lines))]
    texts = [f"{body}\n{line}" for body, line in zip(bodies, lines)]
    assert clean_texts(spark, texts) == [*bodies[:-1], texts[-1]]


def test_near_duplicates_with_replaced_words_leave_no_fragments(spark):
    words = prose(1, 40).split()
    variants = [[*words[:i], "Changed", *words[i + 1 :]] for i in range(2, 40)]
    unique_lines = [prose(seed, 9) for seed in range(100, 143)]
    texts = [
        f"{' '.join(body)}\n{line}"
        for body, line in zip([words] * 5 + variants, unique_lines)
    ]
    assert clean_texts(spark, texts) == [texts[0], *unique_lines[1:]]


def test_line_matching_ignores_whitespace_differences(spark):
    separators = [" ", "  ", "\t", "\v", "\f", " \r"]
    lines = [f"Share{sep}this page" for sep in separators] + [
        " Share this page",
        "Share this page ",
    ]
    bodies = [prose(seed, 60) for seed in range(len(lines))]
    assert (
        clean_texts(spark, [f"{body}\n{line}" for body, line in zip(bodies, lines)])
        == bodies
    )


def test_keeps_lines_that_only_share_a_leaf_or_numeric_format(spark):
    texts = [
        f"It was {prose(seed, 8)}\n{seed} {seed * 7} {seed + 1}" for seed in range(12)
    ]
    assert clean_texts(spark, texts) == texts


def test_exact_duplicates_and_repeats_within_a_text_do_not_count_as_recurring(spark):
    texts = [f"A shared line\n{prose(1, 40)}"] * 9 + ["A shared line\n" * 9]
    assert clean_texts(spark, texts) == texts


def test_first_of_many_near_duplicates_is_kept_intact(spark):
    body = f"{prose(1, 80)}\n{prose(2, 80)}"
    unique_lines = [prose(seed, 9) for seed in range(10, 16)]
    texts = [f"{body}\n{line}" for line in unique_lines]
    assert clean_texts(spark, texts) == [texts[0], *unique_lines[1:]]


@pytest.mark.parametrize("broadcast_limit", [0, 1_000], ids=["shuffled", "broadcast"])
def test_large_leaves_and_edge_cases_match_brute_force(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(line_templates, "MAX_BROADCAST_LEAVES", broadcast_limit)
    rng = random.Random(0)
    tokens = ["a", "a", "a", "b", "b", "c", "7", "x9", "-", WILDCARD, "\t"]

    def generate_line():
        return " ".join(rng.choices(tokens, k=rng.randrange(9)))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(6))) for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, *texts[:20], "a b\nown\n" * 20_000]
    texts += [f"{prose(0, 20_000)} {name}" for name in NAMES]
    expected = brute_force_drop_recurring_lines(texts)
    assert clean_texts(spark, texts) == expected != texts


def test_job_matches_brute_force(spark, medium_data):
    texts = list(stored(medium_data, "documents", "text").values())
    rows = collect_sorted_by_id(jobs.texts_without_boilerplate(spark, medium_data))
    assert [row.text for row in rows] == brute_force_drop_recurring_lines(texts)
    assert 0 < sum(row.n_dropped for row in rows) < sum(row.n_lines for row in rows) / 4
