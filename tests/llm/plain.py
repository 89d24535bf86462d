"""The operators' results by plain loops, for tables of test size."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def fingerprint(text: str | None, size: int = 4) -> int:
    found = words((text or "").translate(LOWER))
    if not found:
        return 0
    shingles = [" ".join(found[n:n + size]) for n in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int = 4) -> dict[int, int]:
    """Smallest id reachable, for ids with their fingerprints."""
    distinct = sorted(set(prints.values()))
    near = {a: [b for b in distinct if (a ^ b).bit_count() <= distance] for a in distinct}
    group: dict[int, int] = {}
    for start in distinct:
        reach = [start] if start not in group else []
        for at in reach:
            if at not in group:
                group[at] = start
                reach += near[at]
    first: dict[int, int] = {}
    for doc_id in sorted(prints):
        first.setdefault(group[prints[doc_id]], doc_id)
    return {doc_id: first[group[p]] for doc_id, p in prints.items()}


def without_repeated_lines(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """(lines, lines dropped, text that stays) by id."""
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or doc_id == min(holders[key(x)])]
        found[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return found


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    found = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(tuple(found[n:n + 8]) for n in range(len(found) - 7))
    hit = {n + k for n in range(len(found) - 7) if windows[tuple(found[n:n + 8])] > 1 for k in range(8)}
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(x in lines[:n] for n, x in enumerate(lines)), len(hit))


def without_repeated_passages(docs: dict[int, str | None], size: int = 20) -> dict[int, tuple[int, int, str]]:
    """(words, words removed, text that stays) by id."""
    seen: set[tuple[str, ...]] = set()
    found = {}
    for doc_id in sorted(docs):
        all_words = words(docs[doc_id])
        gone: set[int] = set()
        for n in range(len(all_words) - size + 1):
            window = tuple(all_words[n:n + size])
            if window in seen:
                gone.update(range(n, n + size))
            seen.add(window)
        found[doc_id] = len(all_words), len(gone), " ".join(w for n, w in enumerate(all_words) if n not in gone)
    return found
