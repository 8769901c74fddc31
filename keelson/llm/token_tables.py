"""The tokenization automaton compiled into tables that take many words at once.

A word's tokens are a path of the automaton (see :mod:`keelson.llm.tokenizer`), and the
state after a token depends on that token alone. All words advance together, token by
token, each along its longest arc, by lookups in four tables:

* letters lead to the longest token that starts at a place (a trie);
* arcs tell which token may follow which. One that is missing is worked out from the
  merges that made the two tokens, undone from the last one back: they may stand side by
  side if no earlier merge would have joined the parts that met at that time;
* merges tell when two tokens side by side are joined;
* where a token may not follow, the next shorter one is tried.

A word for which no arc is left takes back its last token and tries a shorter one there. The
place that it left is on no path to the end, since a place is reached in only one way, so
it is not entered again. A path that reaches the end is the word's only one.
"""

from __future__ import annotations

import numpy as np

from keelson.llm.words import mix

#: Longer words (in bytes) are few, and advance one at a time.
LONGEST_WORD = 40
_ARC_BITS = 20
_NEVER = np.int64(1 << 40)


class Table:
    """Whole numbers by whole-number keys, found for a whole array at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.mask = (1 << (4 * len(keys) + 1).bit_length()) - 1
        self.keys, self.values = np.full(self.mask + 1, -1, np.int64), np.empty(self.mask + 1, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def find(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """The value of each key, or ``missing``."""
        slot, found, left = self._slot(keys), np.full(len(keys), missing, np.int64), np.arange(len(keys))
        while len(left):
            held = self.keys[slot]
            hit = held == keys[left]
            found[left[hit]] = self.values[slot[hit]]
            more = ~hit & (held != -1)
            left, slot = left[more], (slot[more] + 1) & self.mask
        return found


class WordTables:
    """Encode many distinct words of a byte-level vocabulary at once."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str, letter_bytes: dict[str, int]):
        size = max(vocab.values()) + 1
        self.made = np.full(size, -1, np.int64)  # order of the merge that made a token
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        a, b, joined = (np.array([vocab[part(m)] for m in merges], np.int64)
                        for part in (lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1]))
        self.made[joined], self.left[joined], self.right[joined] = np.arange(len(merges)), a, b
        self.size = size
        self.merges = Table(a * size + b, np.arange(len(merges)))

        steps, tokens = {}, [-1]
        self.lengths = np.zeros(size, np.int64)
        made = {m[0] + m[1] for m in merges}
        for label, token in vocab.items():
            letters = label.removesuffix(suffix) if suffix else label
            if label not in made and len(letters) != 1 or any(c not in letter_bytes for c in letters):
                continue  # not reached by merges, such as special tokens
            path = [letter_bytes[c] for c in letters]
            if suffix and label != letters:
                path[-1] += 256  # the last letter of a word
            node = 0
            for letter in path:
                key = node * 512 + letter
                if key not in steps:
                    steps[key] = len(tokens)
                    tokens.append(-1)
                node = steps[key]
            tokens[node] = token
            self.lengths[token] = len(path)
        self.steps = Table(np.fromiter(steps, np.int64, len(steps)), np.fromiter(steps.values(), np.int64, len(steps)))
        self.tokens, self.ends = np.array(tokens, np.int64), 256 if suffix else 0
        #: The longest token that a token starts with, other than itself.
        self.shorter = np.full(size, -1, np.int64)
        above = np.zeros(len(tokens), np.int64)
        above[list(steps.values())] = np.fromiter(steps, np.int64, len(steps)) >> 9
        inner = np.full(len(tokens), -1, np.int64)  # longest token above a node
        for node in range(1, len(tokens)):  # nodes come after those above them
            inner[node] = tokens[above[node]] if tokens[above[node]] >= 0 else inner[above[node]]
        self.shorter[self.tokens[self.tokens >= 0]] = inner[self.tokens >= 0]
        self.arc_keys, self.arcs = np.full(1 << _ARC_BITS, -1, np.int64), np.zeros(1 << _ARC_BITS, bool)

    def _may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each token may follow another, worked out from the merges."""
        allowed, pair = np.ones(len(before), bool), np.arange(len(before))
        until_before = until_after = np.full(len(before), _NEVER)
        while len(pair):
            order = self.merges.find(before * self.size + after, _NEVER)
            # Of equal letters in a row, the first two join first.
            joined = (order < until_before) & (order <= until_after)
            allowed[pair[joined]] = False
            made_before, made_after = self.made[before], self.made[after]
            later = made_before > made_after
            going = ~joined & ((made_before >= 0) | (made_after >= 0))
            until_before, until_after = np.where(later, made_before, until_before)[going], np.where(later, until_after, made_after)[going]
            before, after = np.where(later, self.right[before], before)[going], np.where(later, after, self.left[after])[going]
            pair = pair[going]
        return allowed

    def _follows(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The same by the table of arcs, which learns those that it lacks."""
        keys = before * self.size + after
        slot = (mix(keys.astype(np.uint64)) >> np.uint64(64 - _ARC_BITS)).astype(np.int64)
        known, found = self.arc_keys[slot] == keys, self.arcs[slot]
        if not known.all():
            new, place = np.unique(keys[~known], return_inverse=True)
            arcs = self._may_follow(new // self.size, new % self.size)
            found[~known] = arcs[place]
            self.arc_keys[slot[~known]], self.arcs[slot[~known]] = keys[~known], found[~known]
            # Two keys of one slot: only the one that stayed is right there.
            stayed = self.arc_keys[slot] == keys
            self.arcs[slot[stayed]] = found[stayed]
        return found

    def _longest(self, data: np.ndarray, place: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token at each place of a word that ends at ``ends``, or -1."""
        found, row, node = np.full(len(place), -1, np.int64), np.arange(len(place)), np.zeros(len(place), np.int64)
        while len(row):
            node = self.steps.find(node * 512 + data[place], -1)
            token = np.where(node >= 0, self.tokens[node], -1)
            found[row[token >= 0]] = token[token >= 0]
            going = (node >= 0) & (place + 1 < ends)
            row, node, place, ends = row[going], node[going], place[going] + 1, ends[going]
        return found

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids (32 bits each) of words of 1 to ``LONGEST_WORD`` bytes."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ends = np.cumsum(sizes)
        data[ends - 1] += self.ends
        path = np.full((len(words), LONGEST_WORD + 1), -1, np.int32)
        left = np.zeros(len(data) + 1, bool)  # places that lead nowhere
        row, place, depth = np.arange(len(words)), ends - sizes, np.zeros(len(words), np.int64)
        token = self._longest(data, place, ends)
        while len(row):
            back = token < 0
            if back.any():
                if (depth[back] == 0).any():
                    raise ValueError("a letter of a word is not in the vocabulary")
                left[place[back]] = True
                depth[back] -= 1
                taken = path[row[back], depth[back]]
                path[row[back], depth[back]] = -1
                place[back] -= self.lengths[taken]
                token[back] = self.shorter[taken]
            fits = np.flatnonzero(token >= 0)
            after = place[fits] + self.lengths[token[fits]]
            fits, after = fits[at := (after == ends[row[fits]]) | ~left[after]], after[at]
            inner = np.flatnonzero(depth[fits] > 0)
            allowed = np.ones(len(fits), bool)
            allowed[inner] = self._follows(path[row[fits[inner]], depth[fits[inner]] - 1].astype(np.int64), token[fits[inner]])
            fits, after = fits[allowed], after[allowed]
            path[row[fits], depth[fits]] = token[fits]
            place[fits], depth[fits] = after, depth[fits] + 1
            token = np.where(token >= 0, self.shorter[token], token)
            going = np.ones(len(row), bool)
            going[fits] = after < ends[row[fits]]
            onward = fits[going[fits]]
            token[onward] = self._longest(data, place[onward], ends[row[onward]])
            row, place, depth, token = row[going], place[going], depth[going], token[going]
        ids, stops = path[path >= 0].tobytes(), np.cumsum((path >= 0).sum(axis=1) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]
