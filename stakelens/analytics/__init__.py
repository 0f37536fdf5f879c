"""Reports on client diversity, returns, stake and nodes. Each validator, block or node is counted once."""
