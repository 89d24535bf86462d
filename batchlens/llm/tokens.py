"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a process keeps, about 200 MB; beyond it, it starts anew.
KNOWN_WORDS = 1 << 20
#: Words that go to the tokenizer as one text.
TOGETHER = 100
#: Latin, Greek and Cyrillic letters, which never join with a letter beside them.
LETTERS = [chr(c) for c in range(0x530) if chr(c).isalpha()]


class Encoder:
    """Encodes texts and remembers the ids of words it has seen.

    Byte-pair tokenizers never merge across the start of white space, so a
    text is cut before single line feeds and single spaces, and the parts'
    ids are put together. Where a part might depend on what stands around it,
    the text is encoded whole: with other or more white space, or with what
    might be a special token.

    They also take a run of letters, and the marks behind it, as one piece
    each. Such words go straight to the model, without a search for pieces.
    """

    def __init__(self, path: str, most_words: int = KNOWN_WORDS) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        #: how special tokens begin, or all of one that begins with a letter
        self.specials = {t.content if t.content[:1].isalpha() else t.content[:2]
                         for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: each letter as the model spells it, and what a space before a word becomes
        forms = {letter: self._pieces(letter) for letter in LETTERS}
        self.spelling = {ord(letter): form[0] for letter, form in forms.items() if len(form) == 1}
        self.space = self._pieces(" a")[0].removesuffix("a")
        #: marks that stay together, apart from the letters before them
        marks = [m for m in punctuation if self._pieces(f"a{m}.{m}") == ["a", f"{m}.{m}"]]
        letters = "".join(map(chr, self.spelling))
        self.plain = re.compile(f"(\n?)([{letters}]+)([{re.escape(''.join(marks))}]*)")
        self.line_feed = self._whole(["\n"])[0]
        self.known: dict[str, bytes | None] = {}
        self.most_words = most_words

    def _pieces(self, text: str) -> list[str]:
        """What the model gets of a text, which it encodes piece by piece."""
        normalizer = self.tokenizer.normalizer
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece, spelled as the model wants it."""
        ids = [token.id for token in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _learn(self, parts: set[str]) -> None:
        """A part that begins with a line feed opens a line; others follow a space."""
        known, endings, rest = self.known, {"": b""}, []
        for part in parts:
            if plain := self.plain.fullmatch(part):
                opens, letters, marks = plain.groups()
                if opens:
                    ids = self.line_feed + self._piece(letters.translate(self.spelling))
                else:
                    ids = known.get(letters) or self._piece(self.space + letters.translate(self.spelling))
                if marks not in endings:
                    endings[marks] = self._piece(marks)
                known[part] = ids + endings[marks]
            else:
                rest.append(part)
        bodies = {part: part.removeprefix("\n") for part in rest}
        unsure = {part for part, body in bodies.items()
                  if not part or body[:1].isspace() or body[-1:].isspace()}
        known.update(dict.fromkeys(unsure))
        opening = [part for part in rest if part[:1] == "\n" and part not in unsure]
        known.update(zip(opening, self._whole(opening)))
        words = [part for part in rest if part[:1] != "\n" and part not in unsure]
        groups = [words[n:n + TOGETHER] for n in range(0, len(words), TOGETHER)]
        joined = [" " + " ".join(group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch(joined, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            ends = np.searchsorted([start for start, _ in found.offsets], np.cumsum([len(w) + 1 for w in group]))
            known.update((w, part.tobytes()) for w, part in zip(group, np.split(ids, ends)))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian numbers of ``dtype``."""
        decoded = [t.decode("utf-8", "replace") for t in texts]
        # the first line gets a line feed too, whose ids are left out below
        lines = pa.array(["\n" + t.replace("\n", " \n") for t in decoded], pa.large_string())
        split = pc.split_pattern(lines, " ")
        parts = split.flatten().dictionary_encode()
        different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most_words:
            self.known.clear()
        self._learn(set(different).difference(self.known))
        ids = pa.array([self.known[p] for p in different], pa.large_binary()).take(parts.indices)
        first = split.offsets.to_numpy()
        ends = np.frombuffer(ids.buffers()[1], np.int64)[first].tolist()
        unsure = np.diff(np.append(0, np.cumsum(ids.is_null()))[first]).tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        found = []
        for text, start, end, whole in zip(decoded, ends, ends[1:], unsure):
            whole = (whole or "\n\n" in text or text[:1] == "\n" or text[-1:] == "\n"
                     or any(special in text for special in self.specials))
            found.append(self._whole([text])[0] if whole else bytes(joined[start + len(self.line_feed):end]))
        return found


@cache
def encoder(path: str, most_words: int = KNOWN_WORDS) -> Encoder:
    """One encoder per tokenizer file and process. Tasks run one after
    another in a process, so its words serve them all."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    return Encoder(path, most_words)
