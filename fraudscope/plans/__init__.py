"""Jobs: each reads tables, builds one plan and returns or writes its result."""
