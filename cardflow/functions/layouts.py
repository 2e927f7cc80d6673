"""Record layouts of a statement page, as Java regular expressions.

A record is a run of lines, each preceded by a newline.  Pages are scanned with
three passes in priority order (installment, transaction, payment); each pass
removes its matches before the next one runs, so text joined by a removal can
form a new match.

Flags: ``(?d)`` makes ``\\n`` the only line terminator, so ``.`` is any
character but ``\\n``; ``(?U)`` makes ``\\d`` match every Unicode decimal digit.
Whitespace is Unicode White_Space plus the ASCII separators U+001C..U+001F.
"""

_FLAGS = "(?dU)"
_WS = r"[\s\x1C-\x1F]"
_DATE = r"\n\d{2}/\d{2}/\d{4}"
_TEXT = r"\n.+"
_MONEY = r"\$\d{1,1000}\.\d{1,1000}"

# Priority 1: date; seller; signed amount followed by exactly one whitespace
# character; "TRANSACTION", one whitespace character and the rest of the line.
INSTALLMENT = _FLAGS + _DATE + _TEXT + r"\n[-+]?" + _MONEY + _WS + r"\nTRANSACTION" + _WS + r".*"

# Priority 2: date; description; one-digit rate with "%"; signed cashback; signed amount.
TRANSACTION = _FLAGS + _DATE + _TEXT + r"\n\d%" + r"\n[-+]?" + _MONEY + r"\n[-+]?" + _MONEY

# Priority 3 (catch-all): date; description; amount with an optional minus (never plus).
PAYMENT = _FLAGS + _DATE + _TEXT + r"\n-?" + _MONEY

# Passes in the order they are applied to a page.
PASSES = [("installment", INSTALLMENT), ("transaction", TRANSACTION), ("payment", PAYMENT)]

# A literal every match of a pass contains; a page without it skips that pass.
PASS_LITERALS = {"installment": "\nTRANSACTION", "transaction": "%\n", "payment": "$"}

# Fields each kind must split into (lines after the leading newline).
FIELD_COUNTS = {"payment": 3, "transaction": 5, "installment": 4}

# A remainder line that is nothing but a date: a record the layouts missed.
BARE_DATE_LINE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

DATE_FORMAT = "MM/dd/yyyy"
