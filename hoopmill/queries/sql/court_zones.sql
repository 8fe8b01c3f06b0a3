SELECT * FROM (VALUES
    (0, 'Restricted Area'), (1, 'In The Paint (Non-RA)'), (2, 'Mid-Range'),
    (3, 'Left Corner 3'), (4, 'Right Corner 3'), (5, 'Above the Break 3')
) zones(place, zone)
