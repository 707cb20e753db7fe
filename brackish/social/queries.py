"""Named queries over the forum comments and microblog posts in a data directory, which also contains the word lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.functions.text import ascii_only, extract_hashtags
from brackish.operators.profile import get_rows_at
from brackish.operators.sets import union_labelled
from brackish.operators.sizes import repartition_by_key, repartition_if_small
from brackish.social import cleaning, clouds, exports, mood, sentiment, terms, words
from brackish.social.keywords import filter_by_keywords, count_matches
from brackish.social.wordlists import WordLists
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table

# Zero-based positions of the first five comments, plus a later one as a spot check.
_COMMENT_PREVIEW_POSITIONS = (0, 1, 2, 3, 4, 11930)
_MATCH_PREVIEW_POSITIONS = (0, 1, 2, 3, 4, 129)


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def _read_keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_keywords(_read_comments(spark, data_dir))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "microblog_posts")


def load_comment_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from all forum exports as typed comments and quarantine the invalid ones."""
    records = exports.parse_export_records(
        read_table(spark, data_dir, "comment_exports")
    )
    with TableStore.fresh(spark).draft() as draft:
        return exports.load_exports(draft, records).drop("record_no")


def keyword_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments that mention microplastics together with ocean, lake or water."""
    return _read_keyword_matches(spark, data_dir).select(
        "row_no", "id", "community", "body"
    )


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments that match the keywords, and how many of those have a non-null community."""
    return count_matches(_read_comments(spark, data_dir))


def comment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows and one later row, both for all comments and for the keyword matches."""
    comments = _read_comments(spark, data_dir).select("row_no", "community", "body")
    previews = {
        "all": get_rows_at(comments, "row_no", _COMMENT_PREVIEW_POSITIONS),
        "keyword": get_rows_at(
            filter_by_keywords(comments), "row_no", _MATCH_PREVIEW_POSITIONS
        ),
    }
    return union_labelled(previews, "subset")


def clean_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of every comment, cleaned for sentiment scoring."""
    clean_text = cleaning.clean_scoring_text(
        F.col("body"), WordLists(spark, data_dir).emoji
    )
    return repartition_if_small(_read_comments(spark, data_dir), "row_no").select(
        "row_no", clean_text.alias("clean_text")
    )


def clean_forum_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of each keyword match."""
    comments = repartition_if_small(
        _read_keyword_matches(spark, data_dir), "row_no"
    ).select("row_no", "body")
    return cleaning.cleaned_comments(comments, WordLists(spark, data_dir).emoji)


def clean_microblog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of each microblog post."""
    posts = repartition_if_small(_read_posts(spark, data_dir), "row_no").select(
        "row_no", "description"
    )
    return cleaning.clean_posts(posts, WordLists(spark, data_dir).emoji)


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags from each microblog post without normalizing them."""
    return _read_posts(spark, data_dir).select(
        "row_no", extract_hashtags(F.col("description")).alias("hashtags")
    )


def emoji_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace emoji with words in each microblog post, and add an ASCII-only version for tools that require it."""
    demojized_text = WordLists(spark, data_dir).emoji.to_words(F.col("description"))
    posts = repartition_if_small(_read_posts(spark, data_dir), "row_no").select(
        "row_no", demojized_text.alias("worded_text")
    )
    return posts.withColumn("ascii_text", ascii_only(F.col("worded_text")))


def word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opinion word's contribution to the sentiment score of its microblog post."""
    posts = repartition_if_small(_read_posts(spark, data_dir), "row_no")
    return sentiment.extract_opinion_words(
        posts, WordLists(spark, data_dir).lexicon, "row_no", "description"
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four sentiment scores for each microblog post from its raw text."""
    posts = repartition_if_small(_read_posts(spark, data_dir), "row_no")
    return sentiment.compute_scores_by_key(
        posts, WordLists(spark, data_dir).lexicon, ["row_no"], "description"
    )


def forum_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword matches, deduplicated by id, with their sentiment scores and label."""
    with TableStore.fresh(spark).draft() as draft:
        return mood.write_scored_comments(
            draft, _read_keyword_matches(spark, data_dir), WordLists(spark, data_dir)
        )


def forum_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distribution of negative, neutral and positive keyword matches for use in a pie chart."""
    scored = mood.comment_scores(
        mood.deduplicate_comments(_read_keyword_matches(spark, data_dir)),
        WordLists(spark, data_dir),
        "id",
    )
    return (
        TableStore.fresh(spark)
        .save(mood.SENTIMENT_SUMMARY, mood.sentiment_summary(scored))
        .orderBy("type")
    )


def community_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by community and month."""
    return mood.aggregate_monthly_sentiment(
        _read_comments(spark, data_dir), WordLists(spark, data_dir)
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts and sentiment by hashtag."""
    return mood.aggregate_hashtag_sentiment(
        repartition_if_small(_read_posts(spark, data_dir), "row_no"),
        WordLists(spark, data_dir).lexicon,
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missing from the lexicon and score their association with negative or positive comments."""
    return mood.find_lexicon_candidates(
        _read_comments(spark, data_dir), WordLists(spark, data_dir)
    )


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nouns, proper nouns and adjectives, with their positions, from the keyword matches."""
    comments = repartition_if_small(
        _read_keyword_matches(spark, data_dir), "row_no"
    ).select("row_no", "body")
    return clouds.tokenize_comments(comments, WordLists(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency and document frequency of each content word in the keyword matches."""
    lists = WordLists(spark, data_dir)
    tokens = clouds.tokenize_comments(
        repartition_by_key(_read_keyword_matches(spark, data_dir), "row_no"), lists
    )
    return terms.count_terms(tokens, lists.stop_words)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations in the keyword matches."""
    lists = WordLists(spark, data_dir)
    tokens = clouds.tokenize_comments(
        repartition_by_key(_read_keyword_matches(spark, data_dir), "row_no"), lists
    )
    return terms.find_collocations(tokens, lists.stop_words)


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score content words in the keyword matches by co-occurrence centrality (TextRank) rather than frequency."""
    lists = WordLists(spark, data_dir)
    tokens = clouds.tokenize_comments(
        repartition_by_key(_read_keyword_matches(spark, data_dir), "row_no"), lists
    )
    return words.compute_textrank(tokens, lists.stop_words)


def forum_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 100 terms in the keyword matches."""
    word_cloud = clouds.build_comment_word_cloud(
        _read_keyword_matches(spark, data_dir), WordLists(spark, data_dir)
    )
    return TableStore.fresh(spark).save(clouds.FORUM_TERMS, word_cloud)


def microblog_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 100 terms in the microblog posts."""
    word_cloud = clouds.build_post_word_cloud(
        _read_posts(spark, data_dir), WordLists(spark, data_dir)
    )
    return TableStore.fresh(spark).save(clouds.MICROBLOG_TERMS, word_cloud)


def terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms in the keyword matches for each sentiment label."""
    return clouds.top_terms_by_sentiment(
        _read_keyword_matches(spark, data_dir), WordLists(spark, data_dir)
    )


def platform_term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms overrepresented in the forum's keyword matches relative to the microblog, and vice versa."""
    lists = WordLists(spark, data_dir)
    forum_tokens = clouds.tokenize_comments(
        repartition_if_small(_read_keyword_matches(spark, data_dir), "row_no"), lists
    )
    microblog_tokens = clouds.tokenize_posts(
        repartition_if_small(_read_posts(spark, data_dir), "row_no"), lists
    )
    return terms.contrast_terms(forum_tokens, microblog_tokens, lists.stop_words)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words account for at least 0.1% of all forum tokens, as keyword and stop word candidates."""
    comments = repartition_if_small(_read_comments(spark, data_dir), "row_no")
    return words.estimate_frequent_words(
        comments, "body", WordLists(spark, data_dir).stop_words
    )
