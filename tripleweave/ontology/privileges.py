"""The privileges that can be granted on each family of securable object."""

from typing import NamedTuple

# Privilege labels for each family, as written in GRANT statements.
LABELS = {
    "Catalog": """
        ALL PRIVILEGES, APPLY TAG, BROWSE, CREATE FUNCTION, CREATE MATERIALIZED VIEW, CREATE MODEL,
        CREATE SCHEMA, CREATE TABLE, CREATE VOLUME, EXECUTE, EXTERNAL USE SCHEMA, MANAGE, MODIFY,
        READ VOLUME, REFRESH, SELECT, USE CATALOG, USE SCHEMA, WRITE VOLUME""",
    "CleanRoom": "ALL PRIVILEGES, BROWSE, EXECUTE CLEAN ROOM TASK, MANAGE, MODIFY CLEAN ROOM",
    "Connection": "ALL PRIVILEGES, CREATE FOREIGN CATALOG, MANAGE, USE CONNECTION",
    "ExternalLocation": """
        ALL PRIVILEGES, BROWSE, CREATE EXTERNAL TABLE, CREATE EXTERNAL VOLUME, CREATE FOREIGN SECURABLE,
        CREATE MANAGED STORAGE, EXTERNAL USE LOCATION, MANAGE, READ FILES, WRITE FILES""",
    "ExternalMetadata": "ALL PRIVILEGES, BROWSE, MANAGE, MODIFY",
    "Function": "ALL PRIVILEGES, APPLY TAG, CREATE MODEL VERSION, EXECUTE, MANAGE",
    "MaterializedView": "ALL PRIVILEGES, APPLY TAG, MANAGE, REFRESH, SELECT",
    "Metastore": """
        CREATE CATALOG, CREATE CLEAN ROOM, CREATE CONNECTION, CREATE EXTERNAL LOCATION,
        CREATE EXTERNAL METADATA, CREATE PROVIDER, CREATE RECIPIENT, CREATE SERVICE CREDENTIAL,
        CREATE SHARE, CREATE STORAGE CREDENTIAL, SET SHARE PERMISSION, USE MARKETPLACE ASSETS,
        USE PROVIDER, USE RECIPIENT, USE SHARE""",
    "Procedure": "ALL PRIVILEGES, EXECUTE, MANAGE",
    "Schema": """
        ALL PRIVILEGES, APPLY TAG, CREATE FUNCTION, CREATE MATERIALIZED VIEW, CREATE MODEL, CREATE TABLE,
        CREATE VOLUME, EXECUTE, EXTERNAL USE SCHEMA, MANAGE, MODIFY, READ VOLUME, REFRESH, SELECT,
        USE SCHEMA, WRITE VOLUME""",
    "ServiceCredential": "ACCESS, ALL PRIVILEGES, CREATE CONNECTION, MANAGE",
    "Share": "SELECT",
    "StorageCredential": """
        ALL PRIVILEGES, CREATE EXTERNAL LOCATION, CREATE EXTERNAL TABLE, MANAGE, READ FILES, WRITE FILES""",
    "Table": "ALL PRIVILEGES, APPLY TAG, MANAGE, MODIFY, SELECT",
    "View": "ALL PRIVILEGES, APPLY TAG, MANAGE, SELECT",
    "Volume": "ALL PRIVILEGES, MANAGE, READ VOLUME, WRITE VOLUME",
}

# Privileges that also have an alias class without the family prefix.
UNPREFIXED_ALIASES = {("Catalog", "CREATE SCHEMA"), ("Catalog", "USE CATALOG")}


class Privilege(NamedTuple):
    """An ontology class for a privilege, which is a subclass of both its action class and its family class."""

    privilege_class: str
    family: str
    label: str
    action: str


def _build_privilege_classes(family: str, label: str) -> list[Privilege]:
    words = label.title().split()
    name = "".join(words)
    if name in ("AllPrivileges", "ApplyTag"):
        action = name
    else:
        action = "Use" if name.startswith("ExternalUse") else words[0]
    prefixes = (family, "") if (family, label) in UNPREFIXED_ALIASES else (family,)
    return [Privilege(prefix + name, family, label, action) for prefix in prefixes]


PRIVILEGES = tuple(
    privilege
    for family, labels in LABELS.items()
    for label in labels.split(",")
    for privilege in _build_privilege_classes(family, label.strip())
)
