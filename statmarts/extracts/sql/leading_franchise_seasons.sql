SELECT franchid, yearid, name, w, l FROM teams SEMI JOIN ${top_franchises} USING (franchid)
