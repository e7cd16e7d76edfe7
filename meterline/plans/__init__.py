"""Access plans for frequent queries: table copies with optimised layouts that act as indexes."""
