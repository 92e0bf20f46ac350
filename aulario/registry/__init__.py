"""School registry: yearly school attributes, change history and coverage checks."""
