"""Document chunking, embedding, vector search and question answering."""
