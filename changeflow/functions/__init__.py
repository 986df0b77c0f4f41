"""Column-level rules: state bits, audit stamps and UUID conversions."""

from .bits import clear_bit_when, has_bit, set_bit
from .stamps import (
    keep_stored_values,
    stamp_author,
    stamp_calls,
    stamp_login,
    stamp_time,
    state_after_call,
    typed_lit,
    update_state_bits,
)
from .uuids import (
    convert_uuid_columns,
    uuid_binary_to_text,
    uuid_from_name,
    uuid_text_is_valid,
    uuid_text_to_binary,
)

__all__ = [
    "clear_bit_when",
    "convert_uuid_columns",
    "has_bit",
    "keep_stored_values",
    "set_bit",
    "stamp_author",
    "stamp_calls",
    "stamp_login",
    "stamp_time",
    "state_after_call",
    "typed_lit",
    "update_state_bits",
    "uuid_binary_to_text",
    "uuid_from_name",
    "uuid_text_is_valid",
    "uuid_text_to_binary",
]
