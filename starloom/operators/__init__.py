"""DataFrame operators: keys and lookups, row transforms, change application, type-2 history and checks."""
