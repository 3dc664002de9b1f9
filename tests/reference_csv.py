"""Plain-Python statement of the raw observation line rules, for tests.

Deliberately written as a character loop, independent of Spark's CSV parser
and of the regular expressions the library uses.
"""

HEADER_FIELDS = 32


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def is_blank(line: str) -> bool:
    return strip_cr(line).strip(" \t\n\x0b\x0c\r") == ""


def unescaped_quotes(line: str) -> int:
    return sum(1 for i, c in enumerate(line) if c == '"' and (i == 0 or line[i - 1] != "\\"))


def has_bad_doubled_quote(line: str) -> bool:
    for i in range(len(line) - 1):
        if line[i] == '"' and line[i + 1] == '"':
            before_ok = i == 0 or line[i - 1] == ","
            after_ok = i + 2 == len(line) or line[i + 2] == ","
            if not (before_ok and after_ok):
                return True
    return False


def field_count(line: str) -> int:
    inside, count = False, 1
    for i, c in enumerate(line):
        if c == '"' and (i == 0 or line[i - 1] != "\\"):
            inside = not inside
        elif c == "," and not inside:
            count += 1
    return count


def reason(line: str, header: str) -> str | None:
    text = strip_cr(line)
    if is_blank(text):
        return "blank"
    if text == header:
        return "header"
    if unescaped_quotes(text) % 2 == 1:
        return "unclosed_quote"
    if has_bad_doubled_quote(text):
        return "doubled_quote"
    if field_count(text) != HEADER_FIELDS:
        return "field_count"
    return None


def split_clean(line: str, width: int = HEADER_FIELDS) -> list:
    """Fields of a clean line: quoted fields lose their quotes and backslash
    escapes; empty and "" fields are None."""
    text = strip_cr(line)
    fields, buf, quoted, inside, i = [], [], False, False, 0
    while i < len(text):
        c = text[i]
        if inside:
            if c == "\\" and i + 1 < len(text):
                buf.append(text[i + 1])
                i += 2
                continue
            if c == '"':
                inside = False
            else:
                buf.append(c)
        elif c == '"' and not buf:
            inside, quoted = True, True
        elif c == ",":
            fields.append("".join(buf) or None)
            buf, quoted = [], False
        else:
            buf.append(c)
        i += 1
    fields.append("".join(buf) or None)
    fields = fields[:width] + [None] * (width - len(fields))
    return fields
