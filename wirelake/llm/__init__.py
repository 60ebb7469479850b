"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text` columns and processes the full text.
Unless its docstring says otherwise:

* it returns one row per input row, so duplicates are preserved;
* null text is treated as an empty string, and null IDs are passed through;
* words are delimited by ASCII whitespace: space, tab and line breaks (0x20 and 0x09 to 0x0D);
* extra columns are ignored, regardless of their names;
* empty input produces an empty result.

Nothing else in the library depends on this package.
"""

from wirelake.session import ship_module_to_executors

ship_module_to_executors(__name__)
