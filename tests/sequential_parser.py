"""A plain sequential audit-file parser, written directly from the record rules.

Used only by tests, as a brute-force check of the distributed parser: it walks each
file's lines in order with an explicit quote state.
"""

from __future__ import annotations


def split_records(lines):
    """``lines``: list of (line_no, text) in order. Yields (record_start, text, fields)."""
    i = 0
    n = len(lines)
    while i < n:
        start, text = lines[i]
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            yield start, "", []
            i += 1
            continue
        parts = [text]
        fields, state = _scan(text, None)
        while state is not None and i + 1 < n:
            i += 1
            nxt = lines[i][1]
            nxt = nxt[:-1] if nxt.endswith("\r") else nxt
            parts.append(nxt)
            fields, state = _scan(nxt, (fields, state))
        i += 1
        if state is not None:
            fields = fields + [state[0]]
        yield start, "\n".join(parts), fields


def _scan(text, carry):
    """Scan one line. ``carry`` is (fields, open_field_chars) when inside a quoted field.

    Returns (fields, open) where open is None when the line ends outside a quote,
    else (value_so_far,) of the open field.
    """
    pos = 0
    n = len(text)
    if carry is None:
        fields = []
        in_quote = False
        cur = ""
    else:
        fields, (cur,) = carry[0], carry[1]
        cur = cur + "\n"
        in_quote = True
    at_field_start = carry is None
    while True:
        if in_quote:
            while pos < n:
                ch = text[pos]
                if ch == '"':
                    if pos + 1 < n and text[pos + 1] == '"':
                        cur += '"'
                        pos += 2
                        continue
                    pos += 1
                    in_quote = False
                    break
                cur += ch
                pos += 1
            if in_quote:
                return fields, (cur,)
            while pos < n and text[pos] != ",":
                cur += text[pos]
                pos += 1
            fields.append(cur)
            cur = ""
            if pos >= n:
                return fields, None
            pos += 1
            at_field_start = True
            continue
        if at_field_start and pos < n and text[pos] == '"':
            in_quote = True
            pos += 1
            cur = ""
            continue
        end = text.find(",", pos)
        if end < 0:
            fields.append(text[pos:])
            return fields, None
        fields.append(text[pos:end])
        pos = end + 1
        at_field_start = True
