"""Path resolution for the vocabulary files of public tokenizers."""

import os

from millrace.errors import SettingsError


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read only on the machine that submits the job.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
