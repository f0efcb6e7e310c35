"""Line-first cleaning: judge lines, remove the failing ones, then judge what is left.

Each line with a word is held against three rules:

* punctuation: stray symbols (``#*$%&|<>``, but not the signs of an amount such as ``$5``) come to
  more than a fifth of its words, or exclamation marks to more than half;
* navigation: half or more of its words are bare separators such as ``|`` or ``»``, or it is a list
  of at least three items between separators, that are mostly single words or all short and no sentence;
* boilerplate: it has a stock phrase of sites, such as a cookie notice, for every
  ``PHRASE_WORDS`` of its words; a paragraph that only mentions one stays.

Failing lines are removed. A text is rejected if that takes more than ``most_removed`` of
its words, if it has too few words, or if most of its words lie in repeated three-word
passages. Repeated lines are counted but not removed. NULL and empty texts have no words
and are rejected; rows with equal ids are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from retail_analytics.llm import words as w

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MOST_SYMBOLS = 0.2
MOST_EXCLAMATIONS = 0.5
SEPARATORS = re.compile(r"\s(?:\||»|›|>|·|•|/)(?=\s|$)".encode())
SENTENCE_END = (b".", b"!", b"?", "…".encode())
ITEM_WORDS = 4
# Signs of money, per cent and "and" belong to the text if they touch a letter or digit.
STRAY_SYMBOLS = re.compile(rb"[#*|<>]|(?<![0-9A-Za-z])[%$&](?![0-9A-Za-z])")
PHRASE_WORDS = 15
# Notices and links that sites repeat on their pages, in English, German, French and Spanish.
STOCK_PHRASES = [phrase.encode() for phrase in (
    "accept cookies", "accept all cookies", "we use cookies", "enable javascript", "javascript is disabled", "skip to content",
    "skip to main content", "click here to", "sign up for our newsletter", "terms of use", "terms of service", "privacy policy",
    "back to top", "share on facebook", "share on twitter",
    "cookies akzeptieren", "verwenden cookies", "javascript aktivieren", "zum inhalt springen", "klicken sie hier",
    "newsletter abonnieren", "nutzungsbedingungen", "datenschutzerklärung", "nach oben", "auf facebook teilen",
    "accepter les cookies", "accepter tous les cookies", "utilisons des cookies", "activer javascript", "aller au contenu", "cliquez ici",
    "abonnez-vous à notre newsletter", "conditions d'utilisation", "politique de confidentialité", "haut de page", "partager sur facebook",
    "aceptar las cookies", "aceptar todas las cookies", "utilizamos cookies", "activar javascript", "saltar al contenido",
    "haga clic aquí", "suscríbete a nuestro boletín", "condiciones de uso", "política de privacidad", "volver arriba",
    "compartir en facebook",
)]

FIELDS = [
    ("n_words", LongType()), ("word_chars", LongType()), ("n_symbols", LongType()),
    ("n_dup_lines", LongType()), ("n_repeat_words", LongType()), ("base_failed", BooleanType()),
    ("kept", BooleanType()), ("n_removed_words", LongType()), ("clean_text", StringType()),
]


def line_fails(line: bytes, phrases: Sequence[bytes] = STOCK_PHRASES) -> bool:
    """Whether any of the line rules removes this line; a line without words stays.

    ``phrases`` may leave out stock phrases that the line is known not to have.
    """
    n = len(line.split())
    if not n:
        return False
    symbols = len(line) - len(line.translate(None, b"#*$%&|<>"))
    if symbols > MOST_SYMBOLS * n and len(STRAY_SYMBOLS.findall(line)) > MOST_SYMBOLS * n or line.count(b"!") > MOST_EXCLAMATIONS * n:
        return True
    items = [len(item.split()) for item in SEPARATORS.split(line)]
    if 2 * (len(items) - 1) >= n:
        return True
    if len(items) > 2 and (2 * sum(items) <= 3 * len(items) or max(items) <= ITEM_WORDS and not line.rstrip().endswith(SENTENCE_END)):
        return True
    lower = line.lower() if phrases else b""
    return sum(map(lower.count, phrases)) * PHRASE_WORDS >= n


def clean_lines(text: bytes) -> tuple[bytes, int, int]:
    """The text without failing lines, the words removed, and the repeated lines."""
    lines = text.split(b"\n")
    lower = text.lower()
    phrases = [p for p in STOCK_PHRASES if p in lower]
    seen: set[bytes] = set()
    kept, removed, repeated = [], 0, 0
    for line in lines:
        if line in seen:
            repeated += 1
        elif line and not line.isspace():
            seen.add(line)
        if line_fails(line, phrases):
            removed += len(line.split())
        else:
            kept.append(line)
    return (text if len(kept) == len(lines) else b"\n".join(kept)), removed, repeated


def _repeated_words(words: w.Words) -> np.ndarray:
    """Per text, the words inside three-word windows that the text holds twice or more."""
    start, hashes = w.windows(words.hashes, words.first, 3)
    text = np.repeat(np.arange(len(words.first) - 1, dtype=np.uint64), np.diff(words.first))[start]
    keys = hashes ^ w.mix(text + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return w.per_text(w.covered(start[twice], 3, len(words.hashes)), words.first)


def judge(df: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
          most_removed: float = 0.3, with_text: bool = False) -> DataFrame:
    """Add to each row of ``df`` (which has a binary ``text_bytes``) the columns of FIELDS.

    ``clean_text`` is filled only ``with_text``. ``text_bytes`` is left out of the result;
    columns of ``df`` named like the added ones are replaced.
    """
    added = {name for name, _ in FIELDS}
    df = df.select(*[df[c] for c in df.columns if c not in added])
    kept_fields = [f for f in df.schema.fields if f.name != "text_bytes"]
    schema = StructType(kept_fields + [StructField(n, t) for n, t in FIELDS])
    names = [f.name for f in kept_fields]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text_bytes")
            for block in w.blocks(texts):
                words = w.split(block.data, block.bounds)
                n = np.diff(words.first)
                in_word = w.NOT_SPACE[block.data] & ((block.data & 0xC0) != 0x80)
                repeated = _repeated_words(words)
                symbols = w.per_text(SYMBOLS[block.data], block.bounds)
                lines = [clean_lines(t) for t in (x.as_py() for x in texts[block.rows.start:block.rows.stop])]
                removed = np.array([x[1] for x in lines], dtype=np.int64)
                failed = (n < least_words) | (repeated > most_repeated * n)
                kept = ~failed & (removed <= most_removed * n)
                out = [
                    n, w.per_text(in_word, block.bounds), symbols, [x[2] for x in lines], repeated,
                    failed, kept, removed,
                    [x[0].decode("utf-8", "replace") if with_text and k else None for x, k in zip(lines, kept)],
                ]
                same = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
                types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [same.column(c) for c in names] + [pa.array(x, t) for x, t in zip(out, types)],
                    names=names + [c for c, _ in FIELDS],
                )

    return df.mapInArrow(judged, schema)
