"""The film catalogue: films, people, locations, species and vehicles, and the links between them."""
