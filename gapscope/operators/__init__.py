"""DataFrame transformations for coded health records."""
