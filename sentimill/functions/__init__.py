"""Column expressions shared by the operators."""

from .labels import (CLASS_NAMES, CLASSES, NO_LABEL, SCORE_PLACES, best_by_score,
                     mean_sentiment, rounded, sentiment_code, sentiment_name)
from .text import (BOUNDARY_PATTERN, LEXICON_WORD_PATTERN, MENTION_PATTERN, SPECIAL_PATTERN,
                   URL_PATTERN, boundary_tokens, clean_text, lexicon_words, mentioned_targets,
                   space_tokens, strip_links_and_mentions, trim_white)

__all__ = [
    "BOUNDARY_PATTERN", "CLASSES", "CLASS_NAMES", "LEXICON_WORD_PATTERN", "MENTION_PATTERN",
    "NO_LABEL", "SCORE_PLACES", "SPECIAL_PATTERN", "URL_PATTERN", "best_by_score",
    "boundary_tokens", "clean_text", "lexicon_words", "mean_sentiment", "mentioned_targets", "rounded",
    "sentiment_code", "sentiment_name", "space_tokens", "strip_links_and_mentions", "trim_white",
]
