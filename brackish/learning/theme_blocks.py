"""Per-task NumPy kernels for the LDA topic model, operating on a block of whole posts or on a vocabulary shard.

A block has one entry per distinct (post, word) pair: block-local `post` and `word` indices, a count `n`, and a topic
distribution `division` (its responsibilities). Responsibility and weight matrices have one row per topic. Word indices
are contiguous within each shard, and `cuts` holds the shard boundaries.
"""

from array import array
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

# Dirichlet priors (pseudo-counts) for the post-topic and topic-word distributions.
POST_PRIOR, WORD_PRIOR = 0.1, 0.01

# Arrays keyed by block ID or shard ID, in ascending key order.
ArraysByPartition = Mapping[int, np.ndarray]


def build_block_layout(rows: Iterable[tuple], n_shards: int) -> dict:
    """Index the `posts` and `words` of `(row_no, word, n, drawn, shard)` rows, grouping the words by shard."""
    post_indices = {}
    shard_vocabs = [{} for _ in range(n_shards)]
    entries = array("i")
    for row_no, word, n, initial_topic, shard in rows:
        vocab = shard_vocabs[shard]
        entries.extend(
            (
                post_indices.setdefault(row_no, len(post_indices)),
                vocab.setdefault(word, len(vocab)),
                n,
                initial_topic,
                shard,
            )
        )
    post, word, n, initial_topic, shard = (
        np.array(entries, np.int32).reshape(-1, 5).T.copy()
    )
    shard_offsets = np.cumsum([0, *map(len, shard_vocabs)], dtype=np.int32)
    block = {
        "post": post,
        "word": shard_offsets[shard] + word,
        "n": n,
        "cuts": shard_offsets,
    }
    return {
        "posts": list(post_indices),
        "words": dict(enumerate(map(list, shard_vocabs))),
        "drawn": initial_topic,
        "block": block,
    }


def first_division(layout: dict, themes: int) -> dict:
    """Initialise a block with one-hot responsibilities from each entry's randomly assigned topic."""
    return {
        **layout["block"],
        "division": (layout["drawn"] == np.arange(themes)[:, None]).astype(float),
    }


def theme_counts_by(block: dict, owner: str) -> np.ndarray:
    """Compute a block's expected topic counts grouped by `owner`, either 'post' or 'word'."""
    return np.array(
        [
            np.bincount(block[owner], block["n"] * topic_probs)
            for topic_probs in block["division"]
        ],
        float,
    )


def weights_by_shard(block: dict) -> ArraysByPartition:
    """Split a block's local topic-word counts by vocabulary shard."""
    return dict(
        enumerate(np.split(theme_counts_by(block, "word"), block["cuts"][1:-1], axis=1))
    )


def number_words(words_by_block: Mapping[int, list]) -> tuple[int, ArraysByPartition]:
    """Return a shard's vocabulary size and the indices of each block's words in that vocabulary."""
    vocab, indices_by_block = {}, {}
    for block_id, words in words_by_block.items():
        indices_by_block[block_id] = np.array(
            [vocab.setdefault(word, len(vocab)) for word in words], np.int32
        )
    return len(vocab), indices_by_block


def pool_weights(
    shard: tuple[int, ArraysByPartition], pieces: ArraysByPartition
) -> ArraysByPartition:
    """Sum a shard's partial topic-word counts across blocks and return the totals for each block's words."""
    n_words, indices_by_block = shard
    sums = np.zeros((len(next(iter(pieces.values()))), n_words))
    for block_id, indices in indices_by_block.items():
        sums[:, indices] += pieces[block_id]
    return {
        block_id: sums[:, indices] for block_id, indices in indices_by_block.items()
    }


def divide_anew(
    block: dict, pieces: ArraysByPartition, totals: Sequence[float], n_words: int
) -> dict:
    """Apply one CVB0 update, recording the count-weighted L1 change (`moved`) and distance from uniform (`uneven`)."""
    old_probs, new_probs = block["division"], np.empty_like(block["division"])
    for topic, (post_counts, word_counts) in enumerate(
        zip(theme_counts_by(block, "post"), np.hstack(list(pieces.values())))
    ):
        topic_probs = old_probs[topic]
        numerator = (post_counts[block["post"]] - topic_probs + POST_PRIOR) * (
            word_counts[block["word"]] - topic_probs + WORD_PRIOR
        )
        new_probs[topic] = numerator / (
            totals[topic] + n_words * WORD_PRIOR - topic_probs
        )
    new_probs /= new_probs.sum(axis=0)
    delta = sum(
        (block["n"] * abs(after - before)).sum()
        for after, before in zip(new_probs, old_probs)
    )
    distance_from_uniform = sum(
        (block["n"] * abs(after - 1 / len(new_probs))).sum() for after in new_probs
    )
    return {
        **block,
        "division": new_probs,
        "moved": delta,
        "uneven": distance_from_uniform,
    }


def summary(block: dict) -> np.ndarray:
    """Return a block's convergence metrics, `moved` and `uneven`, followed by each topic's expected token count."""
    totals = [(block["n"] * topic_probs).sum() for topic_probs in block["division"]]
    return np.array([block.get("moved", 0), block.get("uneven", 0), *totals])


def weight_rows(layout: dict, block: dict, owner: str) -> Iterable[tuple]:
    """Return one row per 'post' or 'word' in a block, with its key, token count and expected count per topic."""
    keys = (
        layout["posts"]
        if owner == "post"
        else [word for words in layout["words"].values() for word in words]
    )
    token_counts = np.bincount(block[owner], block["n"]).astype(np.int64)
    return zip(
        keys,
        token_counts.tolist(),
        *theme_counts_by(block, owner).tolist(),
        strict=True
    )
