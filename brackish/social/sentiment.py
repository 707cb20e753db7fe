"""Lexicon- and rule-based sentiment scoring, following Hutto and Gilbert, "VADER" (ICWSM 2014).

Each post is exploded into one row per word, including the context the rules need, which avoids window functions. The
words are joined to the lexicon and aggregated back to one row per post before any shuffle. Sums use exact decimals, so
a post whose valences cancel out is neutral regardless of summation order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.numbers import label_by_sign
from brackish.functions.text import NON_SPACE, SPACE, lowercase

# Published VADER constants.
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
MODIFIER_DECAY = {1: 1, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALIZATION_ALPHA = 15

LABELS = ("negative", "neutral", "positive")
PROPORTION_COLUMNS = ("neg", "neu", "pos")
SCORE_COLUMNS = (*PROPORTION_COLUMNS, "compound")

# Matches whitespace-delimited tokens of two or more characters, excluding leading and trailing ASCII punctuation.
_WORD_END = rf"[^{SPACE}\p{{Punct}}]"
_WORD = f"{_WORD_END}{NON_SPACE}*{_WORD_END}"


def tokenize_for_scoring(text: Column) -> Column:
    """Tokenize text for lexicon lookup, preserving the original case."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def sentiment_label(compound: Column) -> Column:
    """Map a compound score to one of `LABELS`. Only a score of exactly zero is neutral."""
    return label_by_sign(compound, *LABELS)


def sum_compound_scores() -> Column:
    """Return an aggregate expression that sums compound scores exactly, at four decimal places."""
    return F.expr("sum(cast(compound AS decimal(8,4)))")


def extract_opinion_words(
    posts: DataFrame, lexicon: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Return the post key, 1-based `word_no`, `token` and `adjusted` valence of each word that has a valence."""
    words = _with_valence(
        _tokenize_with_context(posts, [key], text_col), lexicon
    ).filter("valence IS NOT NULL")
    return _adjust_valence(words, lexicon).select(
        key, "word_no", "token", F.col("adjusted").cast("double")
    )


def compute_scores_by_key(
    posts: DataFrame, lexicon: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return each post's `keys` and `SCORE_COLUMNS`: three proportions that sum to 1 and a compound score in [-1, 1].

    The keys must uniquely identify a post and should be narrow, since they are copied to every word. Only numeric
    values are aggregated, so the cost is linear in text length. All four scores are zero for text with no words, and
    null for null text.
    """
    words = _tokenize_with_context(
        posts.withColumn("_emphasis", _emphasis(text_col)),
        [*keys, "_emphasis"],
        text_col,
    )
    agg_exprs = [
        "max(_emphasis) AS _emphasis",
        "max(n_words) AS n_words",
        "count_if(adjusted != 0) AS n_opinions",
        "sum(coalesce(adjusted, 0.0)) AS balance",
        "sum(if(adjusted > 0, adjusted + 1, 0.0)) AS in_favour",
        "sum(if(adjusted < 0, 1 - adjusted, 0.0)) AS against",
    ]
    adjusted_words = _adjust_valence(
        _with_valence(words, lexicon).filter("word_no = 1 OR valence IS NOT NULL"),
        lexicon,
    )
    return _with_scores(
        adjusted_words.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    ).select(*keys, *SCORE_COLUMNS)


def score_sentiment(
    posts: DataFrame, lexicon: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Add `SCORE_COLUMNS` to `posts`, preserving existing columns. `key` must be unique and non-null."""
    return posts.join(
        compute_scores_by_key(posts, lexicon, [key], text_col), key
    ).select(*posts.columns, *SCORE_COLUMNS)


def _is_all_caps_sql(word_expr: str) -> str:
    return rf"({word_expr} NOT RLIKE r'\p{{Ll}}' AND {word_expr} RLIKE r'\p{{Lu}}')"


def _emphasis(text_col: str) -> Column:
    exclamations, questions = (
        f"(octet_length(`{text_col}`) - octet_length(replace(`{text_col}`, '{m}')))"
        for m in "!?"
    )
    return F.expr(f"""
        least({exclamations}, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST} + CASE
            WHEN {questions} > 3 THEN {MANY_QUESTIONS_BOOST}
            WHEN {questions} > 1 THEN {questions} * {QUESTION_BOOST}
            ELSE 0.0
        END
    """)


def _tokenize_with_context(
    posts: DataFrame, passthrough_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Explode posts into one row per word. A post with no words yields a single row with a null token."""
    return (
        posts.select(
            *passthrough_cols, tokenize_for_scoring(F.col(text_col)).alias("words")
        )
        .withColumn("tokens", F.transform("words", lowercase))
        .selectExpr(
            "*",
            f"nullif(array_position(tokens, '{CONTRAST_WORD}'), 0) AS contrast_no",
            f"exists(words, word -> NOT {_is_all_caps_sql('word')}) AS mixed_case",
        )
        .selectExpr("*", "posexplode_outer(tokens) AS (index, token)")
        .selectExpr(
            *(f"`{name}`" for name in passthrough_cols),
            "coalesce(index, 0) + 1 AS word_no",
            "token",
            "get(words, index) AS word",
            *(
                f"get(tokens, index - {distance}) AS before_{distance}"
                for distance in MODIFIER_DECAY
            ),
            "contrast_no",
            "mixed_case",
            "array_size(words) AS n_words",
        )
    )


def _with_valence(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    return words.join(
        lexicon.filter("kind = 'valence'").select("token", "valence"), "token", "left"
    )


def _adjust_valence(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the `adjusted` valence by applying the all-caps, booster/dampener, negation and contrast rules in order."""
    modifiers = lexicon.filter("kind != 'valence'").selectExpr(
        "token",
        f"CASE kind WHEN 'booster' THEN {MODIFIER_BOOST} WHEN 'dampener' THEN -{MODIFIER_BOOST} END AS boost",
        f"CASE kind WHEN 'negation' THEN {NEGATION_FACTOR} END AS factor",
    )
    boosts = [f"if(mixed_case AND {_is_all_caps_sql('word')}, {CAPITALS_BOOST}, 0.0)"]
    factors = [
        f"if(word_no < contrast_no, {BEFORE_CONTRAST}, if(word_no > contrast_no, {AFTER_CONTRAST}, 1.0))"
    ]
    for distance, decay in MODIFIER_DECAY.items():
        before_col, boost_col, factor_col = (
            f"{name}_{distance}" for name in ("before", "boost", "factor")
        )
        words = words.join(
            modifiers.toDF(before_col, boost_col, factor_col), before_col, "left"
        )
        boosts.append(f"coalesce({boost_col} * {decay}, 0.0)")
        factors.append(f"coalesce({factor_col}, 1.0)")
    boosted = f"valence + cast(sign(valence) AS decimal(1,0)) * ({' + '.join(boosts)})"
    return words.selectExpr(
        "*", f"cast(({boosted}) * {' * '.join(factors)} AS decimal(17,12)) AS adjusted"
    )


def _with_scores(totals: DataFrame) -> DataFrame:
    """Add the score columns, applying emphasis to the dominant polarity. Integer division rounds proportions exactly."""
    weighted = totals.selectExpr(
        "*",
        "cast(against + if(against > in_favour, _emphasis, 0.0) AS decimal(24,12)) AS neg",
        "cast(n_words - n_opinions AS decimal(24,12)) AS neu",
        "cast(in_favour + if(in_favour > against, _emphasis, 0.0) AS decimal(24,12)) AS pos",
        "double(balance + if(balance > 0, _emphasis, if(balance < 0, -_emphasis, 0.0))) AS strength",
    )
    total = "(neg + neu + pos)"
    scores = {
        name: f"(({name} * 2000 + {total}) DIV ({total} * 2)) / 1000"
        for name in PROPORTION_COLUMNS
    }
    scores["compound"] = (
        f"round(strength / sqrt(strength * strength + {NORMALIZATION_ALPHA}), 4)"
    )
    return weighted.withColumns(
        {
            name: F.expr(
                f"CASE WHEN n_words > 0 THEN {sql} WHEN n_words = 0 THEN 0 END"
            )
            for name, sql in scores.items()
        }
    )
