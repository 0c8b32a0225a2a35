"""Lightweight lexicon-based sentiment and toxicity models."""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.text import has_token


@dataclass(frozen=True)
class LexiconModel:
    """A model whose score rises with each distinct lexicon match and reaches 1 at `saturation` matches."""

    words: tuple[str, ...]
    saturation: int

    def hits(self, lowercase_text: Column) -> Column:
        """Count the lexicon words that appear as tokens in non-null, lowercase text."""
        return reduce(
            add, (has_token(lowercase_text, word).cast("int") for word in self.words)
        )

    def score(self, lowercase_text: Column) -> Column:
        """Score non-null, lowercase text from 0 to 1."""
        return F.least(self.hits(lowercase_text), F.lit(self.saturation)) / float(
            self.saturation
        )


# Each model's lexicon and the number of matches needed for the maximum score.
SENTIMENT = LexiconModel(("good", "great", "love", "excellent", "happy"), saturation=3)
TOXICITY = LexiconModel(("hate", "stupid", "idiot", "worst"), saturation=2)

# Results scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5


def is_toxic(toxicity_col: str = "toxicity") -> Column:
    """Check whether the score in `toxicity_col` meets the toxicity threshold."""
    return F.col(toxicity_col) >= TOXICITY_THRESHOLD
