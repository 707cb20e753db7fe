"""Match emoji in text against a lookup table, using the longest match when entries overlap."""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.text import split_words

# Unicode has about 5,000 emoji including variants, so a table above this limit is invalid input.
MAX_EMOJI = 20_000


@dataclass(frozen=True)
class EmojiSet:
    """Emoji and their replacement text, compiled into a single regex to avoid a join and a shuffle."""

    wordings: Mapping[str, str]

    @classmethod
    def from_table(cls, names: DataFrame) -> EmojiSet:
        """Build from an `(emoji, name)` table, normalizing names such as ':face, smiling:' to 'face_smiling'."""
        replacement = F.array_join(split_words(F.translate("name", ",:", "")), "_")
        entries = (
            names.filter(F.col("emoji") != "")
            .select("emoji", replacement)
            .limit(MAX_EMOJI + 1)
            .collect()
        )
        if len(entries) > MAX_EMOJI:
            raise ValueError(f"An emoji table may have at most {MAX_EMOJI} entries.")
        return cls(dict(entries))

    def blank(self, text: Column) -> Column:
        """Replace each known emoji with a single space."""
        return F.regexp_replace(text, self._pattern, " ") if self.wordings else text

    def to_words(self, text: Column) -> Column:
        """Replace each known emoji with its name, without padding. Replacements are not rescanned for emoji."""
        if not self.wordings:
            return text
        replacements = F.from_json(
            F.lit(json.dumps(dict(self.wordings))), "map<string,string>"
        )
        matches = F.regexp_extract_all(text, F.lit(self._pattern), 0)
        segments = F.zip_with(
            F.split(text, self._pattern),
            matches,
            lambda prefix, emoji: F.concat_ws(
                "", prefix, F.try_element_at(replacements, emoji)
            ),
        )
        return F.array_join(segments, "")

    @cached_property
    def _pattern(self) -> str:
        """Regex matching sequences longest first, then single code points. A cheap lookahead skips ASCII letters."""
        sequences = sorted(
            (emoji for emoji in self.wordings if len(emoji) > 1),
            key=lambda emoji: (-len(emoji), emoji),
        )
        branches = [
            "".join(_escape(ord(character)) for character in emoji)
            for emoji in sequences
        ]
        single_code_points = {ord(emoji) for emoji in self.wordings if len(emoji) == 1}
        if single_code_points:
            branches.append(f"[{_char_class_ranges(single_code_points)}]")
        ascii_starts = _char_class_ranges(
            {ord(emoji[0]) for emoji in self.wordings if emoji[0].isascii()}
        )
        return rf"(?=[\P{{ASCII}}{ascii_starts}])(?:{'|'.join(branches)})"


def _escape(code_point: int) -> str:
    return rf"\x{{{code_point:X}}}"


def _char_class_ranges(code_points: set[int]) -> str:
    """Build the body of a regex character class, collapsing consecutive code points into ranges."""
    groups = itertools.groupby(
        enumerate(sorted(code_points)), key=lambda pair: pair[1] - pair[0]
    )
    runs = ([code_point for _, code_point in group] for _, group in groups)
    return "".join(f"{_escape(run[0])}-{_escape(run[-1])}" for run in runs)
