"""Input tables: the source folder, the frame queue and the stored frame objects."""
