"""Plain Python versions of what the operators compute, for small tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def collocations(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    """Rows of (lang, text); pairs that stand half in a longer phrase are dropped."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        covered: Counter = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= min_count:
                for part in (p[:2], p[1:]):
                    covered[part] = max(covered[part], a)
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and not (len(p) == 2 and covered[p] and 100 * covered[p] >= 50 * a):
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def search(docs: list[tuple[int | None, str | None]], items: list[tuple[object, str | None]], top: int) -> list[tuple]:
    """Rows of (item, rank, document, score)."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    texts = [(doc, Counter(term.findall(lower(text)))) for doc, text in docs]
    n_all, l_all = sum(bool(t) for _, t in texts), sum(t.total() for _, t in texts)
    df = Counter(w for _, t in texts for w in t)
    asked: dict[object, set] = defaultdict(set)
    for item, text in items:
        asked[item].update(term.findall(lower(text)))
    out = []
    for item, terms in asked.items():
        found = []
        for doc, t in texts:
            m = 50 + 50 * t.total() * n_all // max(l_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[w] + 1))) * (1_000_000_000 * t[w] // (1000 * t[w] + 20 * m)) for w in terms if t[w])
            if score:
                found.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if unnamed else doc, -score) for rank, (score, unnamed, doc) in enumerate(sorted(found)[:top], 1)]
    return out
