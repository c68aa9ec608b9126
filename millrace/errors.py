"""Validation errors raised before a job writes any output."""


class SettingsError(ValueError):
    """A required setting is missing, or a setting has an invalid value."""


class KeyColumnError(ValueError):
    """A key column is missing, or its type differs between the two sides of a join."""


class SchemaError(ValueError):
    """The input schema is incompatible with the target table or join."""


def require_settings(**settings: object) -> None:
    """Raise a single ``SettingsError`` listing every setting that is None or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise SettingsError(f"These settings need a value: {', '.join(missing)}")
