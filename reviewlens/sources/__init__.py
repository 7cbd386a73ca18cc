"""Tables, delivered files, shards, dictionaries, reports and model storage."""
