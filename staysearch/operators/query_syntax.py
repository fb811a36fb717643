"""The typed query syntax of listing searches, read into a clause tree.

Users type queries such as ``name:(beach OR ocean) AND amenity:wifi``,
``description:"swimming pool"^2``, ``bea*``, ``beah~1`` or
``number_of_reviews:[10 TO *]``.  ``parse_query`` turns such a string into a
small tree of ``Group`` and ``Leaf`` nodes on the driver; the search job then evaluates
every leaf as a Spark plan over the postings or the collection columns.

Rules followed (those of the classic query syntax):

* words without an operator are optional (OR is the default operator);
* ``AND`` / ``&&`` makes the clauses on both sides required, ``+`` makes one
  clause required, ``NOT`` / ``!`` / ``-`` excludes one clause;
* ``field:`` applies to the next word, phrase, range or parenthesised group;
* ``"..."`` is a phrase, ``*`` and ``?`` make a wildcard term, ``~`` a fuzzy
  term (``~`` alone allows two edits, ``~n`` allows ``n``), ``^x`` a boost;
* ``[a TO b]`` includes its bounds, ``{a TO b}`` excludes them, ``*`` is an
  open bound, and the two brackets may be mixed;
* ``\\`` escapes the next character; ``*:*`` matches every listing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MUST, SHOULD, MUST_NOT = "must", "should", "must_not"

# Characters that end a bare word.
_STOP_CHARS = set(' \t\r\n()[]{}:"^~')


@dataclass
class Leaf:
    """One searchable unit: kind is term, phrase, wildcard, fuzzy, range or all."""

    kind: str
    field: str | None
    text: str = ""
    boost: float = 1.0
    edits: int = 0
    slop: int = 0
    low: str | None = None
    high: str | None = None
    include_low: bool = True
    include_high: bool = True


@dataclass
class Group:
    """Clauses combined with their occurs; ``boost`` multiplies the group score."""

    clauses: list[tuple[str, "Leaf | Group"]] = field(default_factory=list)
    boost: float = 1.0


class QuerySyntaxError(ValueError):
    """The query text does not follow the query syntax."""


def _tokens(text: str) -> list[tuple[str, object]]:
    """Split a query into (kind, value) tokens."""
    out: list[tuple[str, object]] = []
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if ch.isspace():
            i += 1
        elif ch in "()":
            out.append((ch, ch))
            i += 1
        elif ch == ":":
            out.append((":", ch))
            i += 1
        elif text.startswith("&&", i):
            out.append(("AND", "&&"))
            i += 2
        elif text.startswith("||", i):
            out.append(("OR", "||"))
            i += 2
        elif ch in "+-!" and (i + 1 < n and not text[i + 1].isspace()):
            out.append(("MOD", "+" if ch == "+" else "-"))
            i += 1
        elif ch == '"':
            j, buf = i + 1, []
            while j < n and text[j] != '"':
                if text[j] == "\\" and j + 1 < n:
                    j += 1
                buf.append(text[j])
                j += 1
            if j >= n:
                raise QuerySyntaxError("unclosed quote")
            out.append(("PHRASE", "".join(buf)))
            i = j + 1
        elif ch in "[{":
            close = min((k for k in (text.find("]", i), text.find("}", i)) if k >= 0), default=-1)
            if close < 0:
                raise QuerySyntaxError("unclosed range")
            parts = text[i + 1:close].split()
            if len(parts) != 3 or parts[1] != "TO":
                raise QuerySyntaxError("a range reads [low TO high]")
            out.append(("RANGE", (parts[0], parts[2], ch == "[", text[close] == "]")))
            i = close + 1
        elif ch in "]}":
            raise QuerySyntaxError(f"{ch!r} without an opening bracket")
        elif ch in "^~":
            j = i + 1
            while j < n and (text[j].isdigit() or text[j] == "."):
                j += 1
            out.append((ch, text[i + 1:j]))
            i = j
        else:
            j, buf, escaped, wild = i, [], False, False
            while j < n and text[j] not in _STOP_CHARS:
                if text[j] == "\\" and j + 1 < n:
                    buf.append(text[j + 1])
                    escaped = True
                    j += 2
                    continue
                buf.append(text[j])
                wild |= text[j] in "*?"
                j += 1
            word = "".join(buf)
            if wild:
                out.append(("PATTERN", text[i:j]))  # with its backslashes, which tell plain characters from wildcards
            elif not escaped and word in ("AND", "OR", "NOT"):
                out.append((word, word))
            else:
                out.append(("WORD", word))
            i = j
    return out


class _Reader:
    def __init__(self, tokens, default_field: str, fuzzy_edits: int):
        self.tokens = tokens
        self.pos = 0
        self.default_field = default_field
        self.fuzzy_edits = fuzzy_edits

    def peek(self, offset: int = 0):
        k = self.pos + offset
        return self.tokens[k] if k < len(self.tokens) else (None, None)

    def take(self):
        tok = self.peek()
        self.pos += 1
        return tok

    def query(self, field_name: str, closing: bool) -> Group:
        group = Group()
        conj = None
        while True:
            kind, _ = self.peek()
            if kind is None:
                if closing:
                    raise QuerySyntaxError("unclosed parenthesis")
                break
            if kind == ")":
                if not closing:
                    raise QuerySyntaxError("unmatched ')'")
                break
            if kind in ("AND", "OR"):
                if not group.clauses:
                    raise QuerySyntaxError(f"{kind} needs a clause before it")
                conj = self.take()[0]
                continue
            mod = None
            if kind == "MOD":
                mod = self.take()[1]
            elif kind == "NOT":
                self.take()
                mod = "-"
            node = self.clause(field_name)
            if mod == "-":
                occur = MUST_NOT
            elif mod == "+" or conj == "AND":
                occur = MUST
            else:
                occur = SHOULD
            if conj == "AND" and group.clauses and group.clauses[-1][0] != MUST_NOT:
                group.clauses[-1] = (MUST, group.clauses[-1][1])
            if node is not None:
                group.clauses.append((occur, node))
            conj = None
        if conj is not None:
            raise QuerySyntaxError("the query ends with an operator")
        return group

    def boost(self, node):
        if self.peek()[0] == "^":
            value = self.take()[1]
            try:
                node.boost *= float(value)
            except ValueError:
                raise QuerySyntaxError("'^' needs a number") from None
            if node.boost <= 0:
                raise QuerySyntaxError("boosts must be positive")
        return node

    def clause(self, field_name: str):
        kind, value = self.peek()
        if kind in ("WORD", "PATTERN") and self.peek(1)[0] == ":":
            self.take()
            self.take()
            if value == "*" and self.peek() == ("PATTERN", "*"):
                self.take()
                return self.boost(Leaf("all", None))
            return self.clause(value)
        kind, value = self.take()
        if kind == "(":
            inner = self.query(field_name, closing=True)
            self.take()
            return self.boost(inner)
        if kind == "PHRASE":
            leaf = Leaf("phrase", field_name, value)
            if self.peek()[0] == "~":
                raw = self.take()[1]
                leaf.slop = _whole(raw) if raw else 0
            return self.boost(leaf)
        if kind == "RANGE":
            low, high, inc_low, inc_high = value
            return self.boost(Leaf("range", field_name, low=None if low == "*" else low,
                                   high=None if high == "*" else high, include_low=inc_low, include_high=inc_high))
        if kind == "WORD":
            if self.peek()[0] == "~":
                raw = self.take()[1]
                edits = self.fuzzy_edits if not raw else _whole(raw)
                if edits not in (0, 1, 2):
                    raise QuerySyntaxError("a fuzzy term allows 0, 1 or 2 edits")
                return self.boost(Leaf("fuzzy", field_name, value, edits=edits))
            return self.boost(Leaf("term", field_name, value))
        if kind == "PATTERN":
            return self.boost(Leaf("wildcard", field_name, value))
        raise QuerySyntaxError(f"unexpected {value!r}")


def _whole(raw: str) -> int:
    """Whole part of a number written after ``~``."""
    try:
        return int(float(raw))
    except ValueError:
        raise QuerySyntaxError(f"'~' needs a number, not {raw!r}") from None


def parse_query(text: str, default_field: str = "contents", fuzzy_edits: int = 2) -> Group:
    """Clause tree of a typed query; words without a field search ``default_field``."""
    reader = _Reader(_tokens(text or ""), default_field, fuzzy_edits)
    return reader.query(default_field, closing=False)
