"""Analysis pipeline stages. Each reads upstream outputs from a store and writes its own."""
