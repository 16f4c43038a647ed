"""SQL expressions that extract the host and path from ``url``. Both are empty if it is null or has no ``://``."""

import string

_URL_PATTERN = "r'://([^/?#]*)([^?#]*)'"

# Everything after the first "://", up to "/", "?" or "#". Only A-Z are lower-cased; any port or user name is kept.
HOST_SQL = (
    f"translate(regexp_extract(coalesce(string(url), ''), {_URL_PATTERN}, 1), "
    f"'{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
# Everything after the host, up to "?" or "#".
PATH_SQL = f"regexp_extract(coalesce(string(url), ''), {_URL_PATTERN}, 2)"
