"""Remove boilerplate lines that recur across documents, even if some of their fields vary.

Lines are parsed like log messages, using the fixed-depth tree from Drain (He et al., ICWS 2017):

1. Tokens containing a digit, `@` or `://` are masked with the wildcard `<*>`. A line is left
   unmasked if masking would leave it with no letters.
2. Each line is assigned to a leaf of the tree by its token count and leading tokens.
3. A line's template keeps the tokens that most other lines in its leaf have at the same position,
   and replaces the rest with wildcards.
4. A rare variant of a line that recurs verbatim inherits that line's template instead. Each of its
   tokens votes for the most frequent such line with the same token at the same position, which
   avoids pairwise line comparisons.

Drain updates a leaf's templates one line at a time, so its result is order-dependent and each leaf
must fit on one machine. Steps 3 and 4 aggregate counts instead, so partitioning has no effect.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, literal
from pitchlake.llm.columns import text_key, join_document_results
from pitchlake.operators.joins import join_lookup
from pitchlake.scratch import materialize, materialize_with_count

MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
SIMILARITY = 0.7

# Maximum number of 8-byte leaf keys to broadcast. Above this, use a shuffle hash join.
MAX_BROADCAST_LEAVES = 1_000_000

WILDCARD = "<*>"

_TOKEN = literal(r"\S+")
_VARIABLE_TOKEN = literal(r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+")
_LETTER = literal(r"\p{L}")

# All whitespace that can occur within a line, other than single spaces.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")


def recurring_templates(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Return each `template` that `drop_recurring_lines` matches, with its `documents` count."""
    lines = _find_recurring_lines(docs, min_documents, leading_tokens, similarity)
    return lines.select("template", "documents").distinct()


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Remove lines from `text` whose template occurs in at least `min_documents` documents.

    Adds `n_lines` and `dropped_lines`, the zero-based indices of the removed lines. `similarity` is
    the minimum fraction of unmasked tokens that a template must retain, and the fraction that must
    vote for the same line for a variant to inherit its template.

    Exact duplicate texts and duplicate rows count as one document and get the same result. To avoid
    removing every copy of a text with many near-duplicates, a document that would lose over half
    its characters keeps the lines whose template occurs in it first (lowest id, nulls last).
    Blank lines are preserved, null and empty texts are unchanged, and no rows are removed.
    """
    lines = _find_recurring_lines(docs, min_documents, leading_tokens, similarity)
    recurring_by_text = lines.groupBy("key").agg(
        *exprs(
            recurring="sort_array(collect_list(line_no))",
            borrowed="sort_array(collect_list(line_no) FILTER (WHERE key != first_holder))",
            characters="sum(characters)",
        )
    )
    return join_document_results(
        docs, text_key(), recurring_by_text, _line_removal_columns
    )


def _line_removal_columns(found: Column) -> dict[str, Column]:
    is_mostly_recurring = 2 * found.characters > F.length("text")
    drop_indices = F.when(is_mostly_recurring, found.borrowed).otherwise(
        found.recurring
    )
    lines = F.split("text", "\n")
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    # Bind the lines to a lambda argument so the text is not split again for every line.
    remaining_lines = F.transform(
        F.array(lines), lambda arr: F.transform(keep_indices, lambda i: arr[i])
    )[0]
    return {
        "text": F.when(
            F.size(drop_indices) > 0, F.array_join(remaining_lines, "\n")
        ).otherwise(F.col("text")),
        "n_lines": F.when(F.col("text") != "", F.size(lines))
        .otherwise(0)
        .cast("bigint"),
        "dropped_lines": F.coalesce(drop_indices, F.array().cast("array<int>")),
    }


def _find_recurring_lines(
    docs: DataFrame, min_documents: int, leading_tokens: int, similarity: float
) -> DataFrame:
    """Return the lines of each distinct text that match a recurring template."""
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
        )
    lines = materialize(_find_candidate_lines(docs, min_documents, leading_tokens))
    templates = _extract_templates(lines, min_documents, Fraction(str(similarity)))
    parsed = materialize(join_lookup(lines.drop("leaf", "masked"), templates, ["form"]))
    first_key_sql = "min(struct(doc_id IS NULL, doc_id, key)).key"
    template_docs = parsed.select("template", "key", "doc_id").distinct()
    template_stats = template_docs.groupBy("template").agg(
        *exprs(documents="count(*)", first_holder=first_key_sql)
    )
    return join_lookup(
        parsed, template_stats.filter(f"documents >= {min_documents}"), ["template"]
    )


def _mask_variables_sql(text: str) -> str:
    return f"regexp_replace({text}, {_VARIABLE_TOKEN}, '{WILDCARD}')"


def _normalise_whitespace_sql(text: str) -> str:
    return f"array_join(regexp_extract_all({text}, {_TOKEN}, 0), ' ')"


def _token_count_sql(line: str) -> str:
    """Build SQL to count tokens, counting spaces as a fast path for typical single-spaced lines."""
    is_irregular_sql = " OR ".join(
        f"contains({line}, {literal(sep)})" for sep in _IRREGULAR_WHITESPACE
    )
    space_count_sql = f"octet_length(trim({line})) - octet_length(replace({line}, ' '))"
    return (
        f"if({is_irregular_sql}, regexp_count({line}, {_TOKEN}), {space_count_sql} + 1)"
    )


def _find_candidate_lines(
    docs: DataFrame, min_documents: int, leading_tokens: int
) -> DataFrame:
    """Assign lines to leaves, then keep and mask those in leaves of `min_documents` or more."""
    prefix_pattern = literal(rf"^(?:\s*+\S++){{0,{leading_tokens}}}")
    prefix_sql = f"regexp_extract(line, {prefix_pattern}, 0)"
    leaf_sql = f"xxhash64({_token_count_sql('line')}, {_normalise_whitespace_sql(_mask_variables_sql(prefix_sql))})"
    lines = (
        docs.select("doc_id", "text", text_key().alias("key"))
        .select(
            "doc_id",
            "key",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(f"line RLIKE {_TOKEN}")
        # Emit the leaf from a generator so it is computed once rather than once per filter.
        .selectExpr("*", f"explode(array({leaf_sql})) AS leaf")
    )
    leaf_sizes = lines.groupBy("leaf").count()
    frequent_leaves, num_leaves = materialize_with_count(
        leaf_sizes.filter(f"count >= {min_documents}").select("leaf")
    )
    frequent_leaves = frequent_leaves.hint(
        "broadcast" if num_leaves <= MAX_BROADCAST_LEAVES else "shuffle_hash"
    )
    masked_sql = f"if({_mask_variables_sql('line')} RLIKE {_LETTER}, {_mask_variables_sql('line')}, line)"
    return (
        join_lookup(lines, frequent_leaves, ["leaf"], "left_semi")
        .groupBy("key", "line_no", "leaf", "line")
        .agg(*exprs(doc_id="min(doc_id)"))
        .withColumns(
            {
                "masked": F.expr(_normalise_whitespace_sql(masked_sql)),
                "characters": F.length("line"),
            }
        )
        .withColumn("form", F.expr("unhex(md5(masked))"))
        .drop("line")
    )


def _extract_templates(
    lines: DataFrame, min_documents: int, similarity: Fraction
) -> DataFrame:
    """Return the `template` for each `form` (masked line hash) with enough frequent tokens."""
    form_counts = lines.groupBy("form", "leaf", "masked").agg(
        *exprs(holders="count(DISTINCT key)")
    )
    unmasked_count_sql = f"size(array_remove(split(masked, ' '), '{WILDCARD}'))"
    min_tokens_sql = f"int(ceil({unmasked_count_sql} * {similarity.numerator}L / {similarity.denominator}))"
    forms = materialize(form_counts.withColumn("needed", F.expr(min_tokens_sql)))
    tokens = (
        forms.selectExpr("*", "posexplode(split(masked, ' ')) AS (place, token)")
        .filter(f"token != '{WILDCARD}'")
        .selectExpr("form", "holders", "place", "xxhash64(leaf, place, token) AS cell")
    )
    token_support = tokens.groupBy("cell").agg(*exprs(support="sum(holders)"))
    votes = (
        tokens.filter(f"holders >= {min_documents}")
        .groupBy("cell")
        .agg(*exprs(vote="hex(max(struct(holders, form)).form)"))
    )
    frequent_tokens = token_support.filter(f"support >= {min_documents}").join(
        votes, "cell", "left"
    )
    aggregations = exprs(
        common="sort_array(collect_list(struct(support, place)), false)",
        votes="collect_list(vote)",
        elected="mode(vote, true)",
    )
    form_stats = (
        join_lookup(tokens.drop("holders"), frequent_tokens, ["cell"])
        .groupBy("form")
        .agg(*aggregations)
    )
    top_votes_sql = "size(votes) - size(array_remove(votes, elected))"
    canonical_form_sql = f"if(holders < {min_documents} AND {top_votes_sql} >= needed, unhex(elected), form)"
    candidates = forms.join(form_stats, "form").filter("size(common) >= needed")
    form_templates = materialize(
        _generalise_forms(candidates.withColumn("original", F.expr(canonical_form_sql)))
    )
    template_lookup = form_templates.selectExpr("form AS original", "template")
    return join_lookup(
        form_templates.drop("template"), template_lookup, ["original"]
    ).drop("original")


def _generalise_forms(forms: DataFrame) -> DataFrame:
    """Build each form's `template` by masking all but its `needed` most frequent tokens and ties."""
    fixed_positions_sql = (
        "filter(common, token -> token.support >= common[needed - 1].support).place"
    )
    wildcard_positions_sql = "array_except(sequence(0, size(tokens) - 1), fixed)"
    sorted_tokens_sql = f"""sort_array(concat(
        transform(fixed, place -> named_struct('place', place, 'token', tokens[place])),
        transform({wildcard_positions_sql}, place -> named_struct('place', place, 'token', '{WILDCARD}'))))"""
    tokenised = forms.select(
        "form",
        "original",
        *exprs(fixed=fixed_positions_sql, tokens="split(masked, ' ')"),
    )
    return tokenised.selectExpr(
        "form", "original", f"array_join({sorted_tokens_sql}.token, ' ') AS template"
    )
