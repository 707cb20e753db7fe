"""Text analytics for forum comments and microblog posts: keyword search, cleaning, sentiment and top terms."""
